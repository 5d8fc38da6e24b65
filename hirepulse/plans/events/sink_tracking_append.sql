-- The appended event table read back equals the source rows.
SELECT create_time, ts, bid, job_id, campaign_id, custom_track, group_id, publisher_id FROM tracking
