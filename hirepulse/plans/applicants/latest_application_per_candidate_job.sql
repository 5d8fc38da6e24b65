-- One application per candidate and job: latest modified, then created, then greatest id.
WITH a AS (SELECT * FROM application WHERE NOT coalesce(first_name = 'firstName' AND last_name = 'lastName', false) AND job_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, job_id ORDER BY last_modified_date DESC NULLS LAST, created_date DESC NULLS LAST, id DESC) AS rn,
             count(*) OVER (PARTITION BY user_id, job_id) AS submissions FROM a)
SELECT user_id, job_id, id, status, score, created_date, submissions FROM r WHERE rn = 1
