-- UUID event time and stored time as yyyy-MM-dd HH:mm:ss UTC text.
SELECT create_time,
       CASE WHEN length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN strftime(make_timestamp(((TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000) * 1000000), '%Y-%m-%d %H:%M:%S') END AS event_time_text,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS stored_ts_text
FROM tracking
