-- Click spend per publisher and campaign, per publisher, and in total.
WITH ev AS (SELECT coalesce(publisher_id, 0) AS p, coalesce(campaign_id, 0) AS c, coalesce(bid, 0) AS bid FROM (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')))
SELECT 2 AS level, p AS publisher_id, c AS campaign_id, sum(bid) AS spend, count(*) AS clicks FROM ev GROUP BY p, c
UNION ALL
SELECT 1, p, NULL, sum(bid), count(*) FROM ev GROUP BY p
UNION ALL
SELECT 0, NULL, NULL, sum(bid), count(*) FROM ev HAVING count(*) > 0
