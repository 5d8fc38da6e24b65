-- Daily traffic of publishers that are unknown, inactive or not live.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE publisher_id IS NOT NULL AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
d AS (
  SELECT publisher_id, CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date", count(*) AS events,
         count(*) FILTER (WHERE custom_track = 'click') AS clicks,
         sum(CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) ELSE 0 END) AS spend
  FROM ev GROUP BY ALL
), s AS (
  SELECT d.*, CASE WHEN p.id IS NULL THEN 'unknown' WHEN p.is_active = 0 THEN 'inactive'
                   WHEN p.is_active = 1 AND p.publisher_status IS DISTINCT FROM 1 THEN 'not_live' END AS status
  FROM d LEFT JOIN master_publisher p ON p.id = d.publisher_id
)
SELECT publisher_id, "Date", status, events, clicks, spend FROM s WHERE status IS NOT NULL
