-- Each campaign's spend of the latest seven days dealt anew: publishers with the best rate get twice theirs until it is used up.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs FROM tracking WHERE length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AND publisher_id IS NOT NULL AND campaign_id IS NOT NULL),
latest AS (SELECT max(secs // 86400) AS d FROM ev WHERE custom_track = 'click'),
pair AS (SELECT campaign_id, publisher_id, sum(CASE WHEN custom_track = 'click' THEN greatest(coalesce(bid, 0), 0) ELSE 0 END) AS spend,
                sum(CASE WHEN custom_track = 'qualified' THEN 1 ELSE 0 END) AS q,
                sum(CASE WHEN custom_track = 'click' AND secs // 86400 > (SELECT d FROM latest) - 7 THEN greatest(coalesce(bid, 0), 0) ELSE 0 END) AS week_spend
         FROM ev GROUP BY ALL),
pub AS (SELECT publisher_id, sum(q) / sum(spend) AS r FROM pair GROUP BY publisher_id HAVING sum(spend) > 0),
rated AS (SELECT campaign_id, publisher_id, week_spend, (q + 50 * r) / (spend + 50) AS rate FROM pair JOIN pub USING (publisher_id) WHERE week_spend > 0),
w AS (SELECT *, sum(week_spend) OVER (PARTITION BY campaign_id) AS total,
             coalesce(sum(2 * week_spend) OVER (PARTITION BY campaign_id ORDER BY round(rate, 12) DESC, publisher_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS given FROM rated),
p AS (SELECT *, greatest(0, least(2 * week_spend, total - given)) AS planned_spend FROM w)
SELECT campaign_id, publisher_id, week_spend, rate, planned_spend, sum(rate * planned_spend) OVER (PARTITION BY campaign_id) AS campaign_expected FROM p
