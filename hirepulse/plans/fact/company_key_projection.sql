-- Company lookup: each company id emitted as both job_id and company_id.
SELECT id AS job_id, id AS company_id FROM company
