-- Daily counts per recognised type, other types and missing types.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
SELECT CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date",
       count(*) FILTER (WHERE custom_track = 'click') AS click,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
       count(*) FILTER (WHERE custom_track IS NOT NULL AND custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified')) AS other,
       count(*) FILTER (WHERE custom_track IS NULL) AS missing
FROM ev GROUP BY ALL
