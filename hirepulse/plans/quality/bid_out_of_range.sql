-- Per known publisher, clicks bid below its minimum or above its maximum bid.
SELECT t.publisher_id, p.min_bid, p.max_bid, count(*) AS clicks,
       count(*) FILTER (WHERE t.bid < p.min_bid) AS below,
       count(*) FILTER (WHERE t.bid > p.max_bid) AS above
FROM tracking t JOIN master_publisher p ON p.id = t.publisher_id
WHERE t.custom_track = 'click' AND t.bid IS NOT NULL
GROUP BY t.publisher_id, p.min_bid, p.max_bid
