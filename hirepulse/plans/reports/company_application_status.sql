-- Applications by status per owning company.
SELECT j.company_id, a.status, count(*) AS applications,
       count(*) FILTER (WHERE a.is_match = 1) AS matched,
       count(*) FILTER (WHERE a.is_rejected = 1) AS rejected,
       avg(a.score) AS mean_score
FROM application a LEFT JOIN job j ON j.id = a.job_id
GROUP BY ALL
