-- Every row with the first rule it breaks, null when clean.
SELECT create_time, ts, bid, job_id, campaign_id, custom_track, group_id, publisher_id,
       CASE WHEN NOT coalesce(length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'bad_create_time'
            WHEN ts IS NULL THEN 'null_ts'
            WHEN custom_track IS NULL OR custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified') THEN 'unrecognised_type'
            WHEN bid < 0 THEN 'negative_bid' END AS reason
FROM tracking
