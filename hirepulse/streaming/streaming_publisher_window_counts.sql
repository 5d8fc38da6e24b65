-- Events and spend per publisher, five-minute event-time window and recognised type.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
SELECT coalesce(publisher_id, 0) AS publisher_id, make_timestamp((secs // 300) * 300 * 1000000) AS window_start, custom_track,
       count(*) AS events, sum(coalesce(bid, 0)) AS spend
FROM ev GROUP BY ALL
