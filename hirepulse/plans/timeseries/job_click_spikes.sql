-- Hours where a job's clicks are at least 10 and at least 3 times the mean of its previous 24 hours.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AND job_id IS NOT NULL),
h AS (SELECT job_id, secs // 3600 AS hi, count(*) AS clicks FROM ev GROUP BY ALL),
b AS (SELECT job_id, hi, clicks,
             coalesce(sum(clicks) OVER (PARTITION BY job_id ORDER BY hi RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) / 24.0 AS baseline
      FROM h)
SELECT job_id, make_timestamp(hi * 3600 * 1000000) AS hour_start, clicks, baseline FROM b WHERE clicks >= 10 AND clicks >= 3 * baseline
