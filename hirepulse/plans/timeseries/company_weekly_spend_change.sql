-- Week-over-week click spend per owning company; weeks start on Monday (UTC).
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AND job_id IS NOT NULL),
w AS (SELECT j.company_id, CAST(date_trunc('week', CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE)) AS DATE) AS week_start,
             sum(coalesce(bid, 0)) AS spend, count(*) AS clicks
      FROM ev JOIN job j ON j.id = ev.job_id WHERE j.company_id IS NOT NULL GROUP BY ALL)
SELECT a.company_id, a.week_start, a.spend, a.clicks, coalesce(b.spend, 0) AS prev_spend, a.spend - coalesce(b.spend, 0) AS change
FROM w a LEFT JOIN w b ON b.company_id = a.company_id AND b.week_start = a.week_start - INTERVAL 7 DAY
