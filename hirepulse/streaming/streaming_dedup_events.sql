-- One row per create_time as stored: earliest non-null ts (nulls latest), other columns least among those rows.
WITH m AS (SELECT create_time, min(ts) AS min_ts FROM tracking GROUP BY create_time),
firsts AS (SELECT t.* FROM tracking t JOIN m USING (create_time) WHERE t.ts = m.min_ts OR m.min_ts IS NULL)
SELECT create_time, min(ts) AS ts, min(bid) AS bid, min(job_id) AS job_id, min(campaign_id) AS campaign_id,
       min(custom_track) AS custom_track, min(group_id) AS group_id, min(publisher_id) AS publisher_id
FROM firsts GROUP BY create_time
