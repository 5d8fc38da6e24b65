-- Click events by exact, case-sensitive type.
SELECT create_time, ts, bid, job_id, campaign_id, custom_track, group_id, publisher_id
FROM tracking WHERE custom_track IN ('click')
