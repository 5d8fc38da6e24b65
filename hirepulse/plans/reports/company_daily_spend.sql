-- Daily spend and funnel counts per owning company, with the number of distinct jobs.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
SELECT j.company_id, CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date", sum(CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) ELSE 0 END) AS spend,
         count(*) FILTER (WHERE custom_track = 'click') AS clicks,
         count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
         count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
         count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified, count(DISTINCT ev.job_id) AS jobs
FROM ev LEFT JOIN job j ON j.id = ev.job_id GROUP BY ALL
