-- Per job group: spend so far, 7-day run rate ending at the latest click date, remaining budget,
-- days until the budget is spent at that rate, and the projected exhaustion date.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE custom_track = 'click' AND group_id IS NOT NULL AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
d AS (SELECT group_id, CAST(DATE '1970-01-01' + CAST(secs // 86400 AS INTEGER) AS DATE) AS "Date", sum(coalesce(bid, 0)) AS spend FROM ev GROUP BY ALL),
a AS (SELECT max("Date") AS as_of FROM d),
g AS (SELECT group_id, sum(spend) AS spend_to_date,
             sum(CASE WHEN "Date" > (SELECT as_of FROM a) - 7 THEN spend ELSE 0 END) AS recent_spend
      FROM d GROUP BY group_id),
j AS (SELECT jg.id AS group_id, jg.budget_group, coalesce(g.spend_to_date, 0) AS spend_to_date,
             coalesce(g.recent_spend, 0) / 7.0 AS run_rate
      FROM job_group jg LEFT JOIN g ON g.group_id = jg.id),
k AS (SELECT *, budget_group - spend_to_date AS remaining,
             CASE WHEN budget_group IS NULL THEN NULL
                  WHEN budget_group - spend_to_date <= 0 THEN 0.0
                  WHEN run_rate > 0 THEN (budget_group - spend_to_date) / run_rate END AS days_left
      FROM j)
SELECT group_id, budget_group, spend_to_date, run_rate, remaining, days_left, (SELECT as_of FROM a) AS as_of,
       CASE WHEN days_left IS NOT NULL THEN CAST((SELECT as_of FROM a) + CAST(ceil(round(days_left, 9)) AS INTEGER) AS DATE) END AS projected_exhaustion
FROM k
