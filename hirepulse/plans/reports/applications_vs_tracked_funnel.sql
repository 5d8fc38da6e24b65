-- Per job and UTC day: applications against tracked qualified and unqualified events.
WITH a AS (SELECT job_id, CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS "Date", count(*) AS applications
           FROM application WHERE job_id IS NOT NULL GROUP BY ALL),
ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE job_id IS NOT NULL AND custom_track IN ('qualified', 'unqualified') AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
t AS (SELECT job_id, CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date",
             count(*) FILTER (WHERE custom_track = 'qualified') AS tq,
             count(*) FILTER (WHERE custom_track = 'unqualified') AS tu
      FROM ev GROUP BY ALL)
SELECT coalesce(a.job_id, t.job_id) AS job_id, coalesce(a."Date", t."Date") AS "Date",
       coalesce(applications, 0) AS applications, coalesce(tq, 0) AS tracked_qualified, coalesce(tu, 0) AS tracked_unqualified,
       coalesce(applications, 0) - coalesce(tq, 0) - coalesce(tu, 0) AS gap
FROM a FULL OUTER JOIN t ON a.job_id = t.job_id AND a."Date" = t."Date"
