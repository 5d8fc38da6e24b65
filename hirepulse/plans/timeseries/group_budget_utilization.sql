-- Each job group's budget against the click spend tracked for it.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
s AS (SELECT group_id, sum(coalesce(bid, 0)) AS spend, count(*) AS clicks FROM ev WHERE group_id IS NOT NULL GROUP BY group_id)
SELECT g.id AS group_id, g.company_id, g.campaign_id, g.budget_group, coalesce(s.spend, 0) AS spend, coalesce(s.clicks, 0) AS clicks,
       g.budget_group - coalesce(s.spend, 0) AS remaining,
       CASE WHEN g.budget_group IS NOT NULL THEN coalesce(s.spend, 0) > g.budget_group END AS over_budget
FROM job_group g LEFT JOIN s ON s.group_id = g.id
