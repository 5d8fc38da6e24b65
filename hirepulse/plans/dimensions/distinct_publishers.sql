-- Every distinct publisher id.
SELECT DISTINCT id AS publisher_id FROM master_publisher
