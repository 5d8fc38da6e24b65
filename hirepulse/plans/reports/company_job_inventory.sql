-- Per company: jobs, active jobs, jobs without a group, groups and total group budget.
SELECT c.id AS company_id, c.name,
       (SELECT count(*) FROM job j WHERE j.company_id = c.id) AS jobs,
       (SELECT count(*) FROM job j WHERE j.company_id = c.id AND j.is_active = 1) AS active_jobs,
       (SELECT count(*) FROM job j WHERE j.company_id = c.id AND j.group_id IS NULL) AS jobs_without_group,
       (SELECT count(*) FROM job_group g WHERE g.company_id = c.id) AS groups,
       (SELECT sum(budget_group) FROM job_group g WHERE g.company_id = c.id) AS total_budget
FROM company c
