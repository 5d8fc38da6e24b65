-- The latest click on an application's job at or before the application.
WITH ev AS (SELECT *, (TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10 AS us FROM tracking WHERE custom_track = 'click' AND length(create_time) = 36 AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
a AS (SELECT id, job_id, publisher_id, epoch_us(created_date) AS applied_us FROM application
      WHERE job_id IS NOT NULL AND NOT coalesce(first_name = 'firstName' AND last_name = 'lastName', false)),
k AS (SELECT DISTINCT job_id, us, coalesce(publisher_id, 0) AS pub, coalesce(bid, 0) AS bid FROM ev),
m AS (SELECT a.*, k.us, k.pub, k.bid, row_number() OVER (PARTITION BY a.id ORDER BY k.us DESC NULLS LAST, k.pub, k.bid) AS n
      FROM a LEFT JOIN k ON k.job_id = a.job_id AND k.us <= a.applied_us)
SELECT id, job_id, publisher_id, pub AS click_publisher_id, make_timestamp(us) AS click_time, bid AS click_bid,
       (applied_us - us) // 1000000 AS seconds_to_apply
FROM m WHERE n = 1
