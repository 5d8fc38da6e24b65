-- Hourly click spend per campaign and its running total.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
h AS (SELECT coalesce(campaign_id, 0) AS campaign_id, secs // 3600 AS hi, sum(coalesce(bid, 0)) AS spend, count(*) AS clicks
      FROM ev GROUP BY ALL)
SELECT campaign_id, make_timestamp(hi * 3600 * 1000000) AS hour_start, spend, clicks,
       sum(spend) OVER (PARTITION BY campaign_id ORDER BY hi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_spend
FROM h
