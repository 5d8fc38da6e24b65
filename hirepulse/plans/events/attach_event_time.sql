-- Events with ts replaced by the UUID event time and Date / Hour buckets; malformed UUIDs left out.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
SELECT create_time, make_timestamp(secs * 1000000) AS ts, bid, job_id, campaign_id, custom_track, group_id, publisher_id,
       CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date", CAST((secs % 86400) // 3600 AS INTEGER) AS "Hour"
FROM ev
