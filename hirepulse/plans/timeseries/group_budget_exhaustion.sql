-- For each group whose total click spend exceeds its budget: the click that first took it over.
WITH ev AS (
  SELECT t.group_id, g.budget_group, CAST(coalesce(t.bid, 0) AS DECIMAL(20, 6)) AS bid, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10000000 AS secs,
         TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) AS ticks,
         lower(create_time) AS ct, t.ts
  FROM tracking t JOIN job_group g ON g.id = t.group_id
  WHERE g.budget_group IS NOT NULL AND t.custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
), r AS (
  SELECT *, sum(bid) OVER w AS running, row_number() OVER w - 1 AS clicks_before, sum(bid) OVER (PARTITION BY group_id) AS total
  FROM ev WINDOW w AS (PARTITION BY group_id ORDER BY ticks, ct, ts NULLS LAST, bid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT group_id, budget_group, make_timestamp(secs * 1000000) AS exhausted_at, CAST(running AS DOUBLE) AS spend_at_exhaustion, clicks_before
FROM r WHERE running > CAST(budget_group AS DECIMAL(20, 6)) AND total > CAST(budget_group AS DECIMAL(20, 6))
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY clicks_before) = 1
