-- Funnel per job: counts by type, conversion rate and qualified share.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
j AS (SELECT coalesce(job_id, 0) AS job_id,
             count(*) FILTER (WHERE custom_track = 'click') AS clicks,
             count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
             count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
             count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified
      FROM ev GROUP BY ALL)
SELECT job_id, clicks, conversion, qualified, unqualified,
       CASE WHEN clicks > 0 THEN conversion / clicks END AS conversion_rate,
       CASE WHEN qualified + unqualified > 0 THEN qualified / (qualified + unqualified) END AS qualified_share
FROM j
