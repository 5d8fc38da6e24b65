-- Per job: first and last event time, events, distinct active hours and whether the job exists.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AND job_id IS NOT NULL)
SELECT job_id, make_timestamp(min(secs) * 1000000) AS first_event, make_timestamp(max(secs) * 1000000) AS last_event, count(*) AS events,
       count(DISTINCT secs // 3600) AS active_hours,
       job_id IN (SELECT id FROM job) AS in_job_table
FROM ev GROUP BY job_id
