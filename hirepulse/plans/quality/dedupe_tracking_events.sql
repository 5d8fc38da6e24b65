-- One row per lower-cased create_time: earliest ts, each other column least among the earliest rows.
WITH t AS (SELECT *, lower(create_time) AS k FROM tracking),
m AS (SELECT k, min(ts) AS min_ts, count(*) AS copies FROM t GROUP BY k),
firsts AS (
  SELECT t.* FROM t JOIN m USING (k)
  WHERE t.ts = m.min_ts OR (m.min_ts IS NULL)
)
SELECT firsts.k AS create_time, min(ts) AS ts, min(bid) AS bid, min(job_id) AS job_id, min(campaign_id) AS campaign_id,
       min(custom_track) AS custom_track, min(group_id) AS group_id, min(publisher_id) AS publisher_id,
       any_value(m.copies) AS copies
FROM firsts JOIN m USING (k)
GROUP BY firsts.k
