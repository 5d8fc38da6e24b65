-- Four per-type hourly aggregates merged on the key; a measure is null where its type had no events.
WITH ev AS (
  SELECT coalesce(job_id, 0) AS job_id, coalesce(publisher_id, 0) AS publisher_id,
         coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id,
         coalesce(bid, 0) AS bid, custom_track,
         (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT)
           - 122192928000000000) // 10000000 AS secs
  FROM tracking
  WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND length(create_time) = 36
    AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
)
SELECT job_id, publisher_id, campaign_id, group_id,
       CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date",
       CAST((secs % 86400) // 3600 AS INTEGER) AS "Hour",
       CASE WHEN count(*) FILTER (WHERE custom_track = 'click') > 0
            THEN sum(bid) FILTER (WHERE custom_track = 'click') END AS spend_hour,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'click') > 0
            THEN count(*) FILTER (WHERE custom_track = 'click') END AS clicks,
       avg(bid) FILTER (WHERE custom_track = 'click') AS bid_set,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'conversion') > 0
            THEN count(*) FILTER (WHERE custom_track = 'conversion') END AS conversion,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'qualified') > 0
            THEN count(*) FILTER (WHERE custom_track = 'qualified') END AS qualified,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'unqualified') > 0
            THEN count(*) FILTER (WHERE custom_track = 'unqualified') END AS unqualified
FROM ev GROUP BY ALL
