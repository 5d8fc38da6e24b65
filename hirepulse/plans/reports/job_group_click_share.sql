-- Per job group and UTC day: each job's clicks, spend and share of the group's clicks.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking
            WHERE custom_track = 'click' AND group_id IS NOT NULL AND job_id IS NOT NULL AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
j AS (SELECT group_id, CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date", job_id, count(*) AS clicks, sum(coalesce(bid, 0)) AS spend FROM ev GROUP BY ALL)
SELECT group_id, "Date", job_id, clicks, spend, sum(clicks) OVER (PARTITION BY group_id, "Date") AS group_clicks,
       clicks / sum(clicks) OVER (PARTITION BY group_id, "Date") AS share
FROM j
