-- Events stored strictly after the default cursor 2026-03-15 00:00:00 UTC.
SELECT create_time, ts, bid, job_id, campaign_id, custom_track, group_id, publisher_id
FROM tracking WHERE ts > TIMESTAMPTZ '2026-03-15 00:00:00+00'
