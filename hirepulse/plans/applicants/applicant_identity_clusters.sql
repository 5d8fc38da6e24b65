-- Candidate accounts linked transitively through shared e-mail or phone keys.
WITH RECURSIVE a AS (SELECT user_id, CASE WHEN length(lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) > 0 AND strpos(email, '@') > 0 THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS ek, CASE WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7 THEN regexp_replace(phone_number, '[^0-9]', '', 'g') END AS pk FROM application WHERE NOT coalesce(first_name = 'firstName' AND last_name = 'lastName', false)),
k AS (SELECT user_id, 'e:' || ek AS key FROM a WHERE ek IS NOT NULL UNION SELECT user_id, 'p:' || pk FROM a WHERE pk IS NOT NULL),
e AS (SELECT DISTINCT x.user_id AS u, y.user_id AS v FROM k x JOIN k y ON x.key = y.key
      UNION SELECT user_id, user_id FROM a),
r(u, v) AS (SELECT u, v FROM e UNION SELECT r.u, e.v FROM r JOIN e ON r.v = e.u)
SELECT u AS user_id, min(v) AS cluster_id, count(DISTINCT v) AS cluster_size FROM r GROUP BY u
