-- How each job's clicks split across publishers.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
p AS (SELECT coalesce(job_id, 0) AS job_id, coalesce(publisher_id, 0) AS publisher_id, count(*) AS clicks FROM ev GROUP BY ALL)
SELECT job_id, publisher_id, clicks, sum(clicks) OVER (PARTITION BY job_id) AS job_clicks,
       clicks / sum(clicks) OVER (PARTITION BY job_id) AS share
FROM p
