-- Per job and clicked hour: spend, and spend and clicks over the trailing 24 hours.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
h AS (SELECT coalesce(job_id, 0) AS job_id, secs // 3600 AS hi, sum(coalesce(bid, 0)) AS spend, count(*) AS clicks
      FROM ev GROUP BY ALL)
SELECT job_id, make_timestamp(hi * 3600 * 1000000) AS hour_start, spend,
       sum(spend) OVER w AS spend_24h, sum(clicks) OVER w AS clicks_24h
FROM h WINDOW w AS (PARTITION BY job_id ORDER BY hi RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
