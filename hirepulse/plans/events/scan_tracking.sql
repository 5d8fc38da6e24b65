-- The event log, every row as stored, with its eight declared columns.
SELECT create_time, ts, bid, job_id, campaign_id, custom_track, group_id, publisher_id FROM tracking
