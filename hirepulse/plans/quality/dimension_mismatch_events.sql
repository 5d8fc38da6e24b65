-- Per job, events whose campaign or group differs from the job's current ones.
SELECT t.job_id, count(*) AS events,
       count(*) FILTER (WHERE t.campaign_id IS NOT NULL AND t.campaign_id IS DISTINCT FROM j.campaign_id) AS campaign_mismatch,
       count(*) FILTER (WHERE t.group_id IS DISTINCT FROM j.group_id) AS group_mismatch
FROM tracking t JOIN job j ON t.job_id = j.id
GROUP BY t.job_id
HAVING campaign_mismatch > 0 OR group_mismatch > 0
