-- Events naming a job id missing from the job table.
SELECT job_id, count(*) AS events,
       sum(CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) ELSE 0 END) AS spend,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM tracking
WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job)
GROUP BY job_id
