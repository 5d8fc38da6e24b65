-- Event time carried by each version-1 UUID, cut to the second; null when malformed.
SELECT create_time, CASE WHEN length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN make_timestamp(((TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000) * 1000000) END AS event_time FROM tracking
