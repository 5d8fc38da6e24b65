-- Silences of a publisher in which at least 5 events would have been usual, hour by hour.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AND publisher_id IS NOT NULL),
n AS (SELECT publisher_id, secs // 3600 AS hi, count(*) AS c FROM ev GROUP BY ALL),
span AS (SELECT publisher_id, min(hi) AS a, (SELECT max(hi) FROM n) AS z FROM n GROUP BY publisher_id),
h AS (SELECT s.publisher_id, s.z, u.hi, coalesce(n.c, 0) AS c
      FROM (SELECT publisher_id, z, unnest(range(a, z + 1)) AS hi FROM span) u JOIN span s USING (publisher_id) LEFT JOIN n ON n.publisher_id = u.publisher_id AND n.hi = u.hi),
usual AS (SELECT *, avg(c) OVER (PARTITION BY publisher_id, hi % 24) AS expected, sum(CASE WHEN c > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY publisher_id ORDER BY hi) AS run FROM h),
silent AS (SELECT publisher_id, run, min(hi) AS a, count(*) AS hours, sum(expected) AS expected_events, max(hi) = max(z) AS ongoing FROM usual WHERE c = 0 GROUP BY ALL)
SELECT publisher_id, make_timestamp(a * 3600 * 1000000) AS started_at, hours, expected_events, ongoing FROM silent WHERE round(expected_events, 3) >= 5
