-- Rows having each defect, and their share of all rows.
WITH f AS (
  SELECT count(*) AS n_all,
         count(*) FILTER (WHERE NOT coalesce(length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)) AS bad_create_time,
         count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE bid IS NULL) AS null_bid,
         count(*) FILTER (WHERE bid < 0) AS negative_bid,
         count(*) FILTER (WHERE job_id IS NULL) AS null_job_id,
         count(*) FILTER (WHERE publisher_id IS NULL) AS null_publisher_id,
         count(*) FILTER (WHERE campaign_id IS NULL) AS null_campaign_id,
         count(*) FILTER (WHERE group_id IS NULL) AS null_group_id,
         count(*) FILTER (WHERE custom_track IS NULL OR custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified')) AS unrecognised_type
  FROM tracking
)
SELECT issue, rows, rows / n_all AS share
FROM f UNPIVOT (rows FOR issue IN (bad_create_time, null_ts, null_bid, negative_bid, null_job_id,
                                   null_publisher_id, null_campaign_id, null_group_id, unrecognised_type))
