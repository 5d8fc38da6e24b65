-- Per event day: events, late arrivals (over 300 s), late share, greatest lag and day crossings.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE ts IS NOT NULL AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
l AS (SELECT CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date", (epoch_us(ts) // 1000000) - secs AS lag, CAST(DATE '1970-01-01' + CAST((epoch_us(ts) // 1000000) // 86400 AS INTEGER) AS DATE) AS ts_date FROM ev)
SELECT "Date", count(*) AS events, count(*) FILTER (WHERE lag > 300) AS late,
       (count(*) FILTER (WHERE lag > 300)) / count(*) AS late_share,
       max(lag) AS max_lag_seconds, count(*) FILTER (WHERE ts_date > "Date") AS crossed_day
FROM l GROUP BY "Date"
