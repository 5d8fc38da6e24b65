-- Daily clicks and spend of jobs marked inactive.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
SELECT ev.job_id, CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date", count(*) AS clicks, sum(coalesce(bid, 0)) AS spend, any_value(j.last_modified_date) AS last_modified_date
FROM ev JOIN job j ON j.id = ev.job_id AND j.is_active = 0
GROUP BY ev.job_id, "Date"
