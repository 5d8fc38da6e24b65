-- Hourly measures rolled up to one row per ids and UTC day; bid_set recomputed, active hours counted.
WITH ev AS (
  SELECT coalesce(job_id, 0) AS job_id, coalesce(publisher_id, 0) AS publisher_id,
         coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id,
         coalesce(bid, 0) AS bid, custom_track,
         (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT)
           - 122192928000000000) // 10000000 AS secs
  FROM tracking
  WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND length(create_time) = 36
    AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
), d AS (
  SELECT job_id, publisher_id, campaign_id, group_id,
         CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date",
         sum(CASE WHEN custom_track = 'click' THEN bid ELSE 0 END) AS spend,
         count(*) FILTER (WHERE custom_track = 'click') AS clicks,
         count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
         count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
         count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
         CAST(count(DISTINCT (secs % 86400) // 3600) AS INTEGER) AS active_hours
  FROM ev GROUP BY ALL
)
SELECT job_id, publisher_id, campaign_id, group_id, "Date", spend, clicks,
       CASE WHEN clicks > 0 THEN spend / clicks ELSE 0 END AS bid_set,
       conversion, qualified, unqualified, active_hours
FROM d
