-- Each publisher's clicks and spend by UTC hour of day, with its share of the publisher's clicks.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
h AS (SELECT coalesce(publisher_id, 0) AS publisher_id, CAST((secs % 86400) // 3600 AS INTEGER) AS hour_of_day, count(*) AS clicks, sum(coalesce(bid, 0)) AS spend
      FROM ev GROUP BY ALL)
SELECT publisher_id, hour_of_day, clicks, spend, clicks / sum(clicks) OVER (PARTITION BY publisher_id) AS share FROM h
