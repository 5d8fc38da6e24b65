-- Per event hour: events, and those whose stored hour differs from the event hour.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE ts IS NOT NULL AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
SELECT CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date", CAST((secs % 86400) // 3600 AS INTEGER) AS "Hour", count(*) AS events,
       count(*) FILTER (WHERE (epoch_us(ts) // 1000000) // 3600 <> secs // 3600) AS shifted
FROM ev GROUP BY ALL
