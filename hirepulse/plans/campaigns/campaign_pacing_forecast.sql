-- Spend so far and projected spend per campaign, day and hour, from the first clicked hour on.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10 AS us FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
k AS (SELECT e.campaign_id, us // 3600000000 AS hi, coalesce(bid, 0) AS bid FROM ev e JOIN campaign c ON c.id = e.campaign_id),
d AS (SELECT campaign_id, hi // 24 AS day, min(hi) AS first_hi FROM k GROUP BY ALL),
g AS (SELECT campaign_id, day, unnest(range(first_hi, least(day * 24 + 23, (SELECT max(hi) FROM k)) + 1)) AS hi FROM d),
s AS (SELECT g.campaign_id, g.day, g.hi, sum(k.bid) AS spend FROM g JOIN k ON k.campaign_id = g.campaign_id AND k.hi // 24 = g.day AND k.hi <= g.hi GROUP BY ALL),
r AS (SELECT s.*, DATE '1970-01-01' + day::INT AS dt, (hi % 24)::INT AS h, c.budget,
             (c.start_date AT TIME ZONE 'UTC')::DATE AS d1, (c.end_date AT TIME ZONE 'UTC')::DATE AS d2
      FROM s JOIN campaign c ON c.id = s.campaign_id),
b AS (SELECT *, CASE WHEN dt BETWEEN d1 AND d2 THEN budget / (d2 - d1 + 1) END AS day_budget FROM r)
SELECT campaign_id, dt AS "Date", h AS "Hour", spend AS spend_so_far, spend / (h + 1) AS run_rate,
       24 * (spend / (h + 1)) AS projected_spend, day_budget,
       CASE WHEN day_budget <> 0 THEN 24 * (spend / (h + 1)) / day_budget END AS budget_use
FROM b
