-- Five-minute (start, start + 5 min] batches of stored ts: rows, bounds, late rows and the cursor handed on.
WITH t AS (
  SELECT *, ((epoch_us(ts) - 1) // 300000000) * 300000000 AS start_us,
         CASE WHEN length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN ((TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000) * 1000000 END AS event_us
  FROM tracking WHERE ts IS NOT NULL
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS next_cursor,
       count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE event_us < start_us - 300000000) AS late_rows
FROM t GROUP BY start_us
