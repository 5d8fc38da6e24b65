-- Events delivered more than once, with distinct versions and the spread of their arrivals.
WITH v AS (SELECT DISTINCT create_time, ts, bid, job_id, campaign_id, custom_track, group_id, publisher_id FROM tracking),
c AS (SELECT create_time, count(*) AS copies, min(ts) AS first_ts, max(ts) AS last_ts FROM tracking GROUP BY create_time)
SELECT c.create_time, copies, (SELECT count(*) FROM v WHERE v.create_time = c.create_time) AS distinct_versions,
       first_ts, last_ts, (epoch_us(last_ts) - epoch_us(first_ts)) // 1000000 AS spread_seconds
FROM c WHERE copies >= 2
