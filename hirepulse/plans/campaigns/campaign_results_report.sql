-- Spend, clicks and applicants of every campaign.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10 AS us FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
k AS (SELECT c.id, count(*) AS clicks, sum(coalesce(bid, 0)) AS spend,
             sum(CASE WHEN DATE '1970-01-01' + (us // 86400000000)::INT < (start_date AT TIME ZONE 'UTC')::DATE
                        OR DATE '1970-01-01' + (us // 86400000000)::INT > (end_date AT TIME ZONE 'UTC')::DATE
                 THEN coalesce(bid, 0) ELSE 0 END) AS outside
      FROM ev JOIN campaign c ON c.id = ev.campaign_id GROUP BY c.id),
a AS (SELECT j.campaign_id AS id, count(DISTINCT user_id) AS applicants FROM application p JOIN job j ON j.id = p.job_id
      WHERE NOT coalesce(first_name = 'firstName' AND last_name = 'lastName', false) GROUP BY 1)
SELECT c.id AS campaign_id, c.company_id, o.name AS company_name, c.budget, coalesce(k.spend, 0)::DOUBLE AS spend,
       coalesce(k.outside, 0)::DOUBLE AS spend_outside_dates, coalesce(k.clicks, 0) AS clicks, coalesce(a.applicants, 0) AS applicants,
       CASE WHEN c.budget <> 0 THEN coalesce(k.spend, 0) / c.budget END AS budget_used,
       CASE WHEN a.applicants > 0 THEN coalesce(k.spend, 0) / a.applicants END AS cost_per_applicant
FROM campaign c LEFT JOIN company o ON o.id = c.company_id LEFT JOIN k ON k.id = c.id LEFT JOIN a ON a.id = c.id
