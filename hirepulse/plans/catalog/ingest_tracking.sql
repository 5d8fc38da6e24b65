-- Good rows keyed by lower-cased create_time: the latest ts wins, ties take each column's greatest value.
WITH g AS (SELECT *, lower(create_time) AS k FROM tracking WHERE ts IS NOT NULL AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
m AS (SELECT k, max(ts) AS mts FROM g GROUP BY k)
SELECT g.k AS create_time, max(g.ts) AS ts, max(bid) AS bid, max(job_id) AS job_id, max(campaign_id) AS campaign_id,
       max(custom_track) AS custom_track, max(group_id) AS group_id, max(publisher_id) AS publisher_id
FROM g JOIN m ON g.k = m.k AND g.ts = m.mts
GROUP BY g.k
