-- The ten jobs with the highest click spend per UTC day.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
d AS (SELECT CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date", coalesce(job_id, 0) AS job_id, sum(CAST(coalesce(bid, 0) AS DECIMAL(20, 6))) AS spend, count(*) AS clicks
      FROM ev GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "Date" ORDER BY spend DESC, clicks DESC, job_id) AS INTEGER) AS rank FROM d)
SELECT "Date", rank, job_id, CAST(spend AS DOUBLE) AS spend, clicks FROM r WHERE rank <= 10
