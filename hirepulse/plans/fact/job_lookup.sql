-- Job lookup: each job with its campaign, group and owning company.
SELECT id AS job_id, campaign_id, group_id, company_id FROM job
