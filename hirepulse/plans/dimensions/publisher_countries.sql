-- One row per publisher and upper-cased, trimmed country from its comma list.
WITH p AS (SELECT id, is_active, publisher_status, unnest(string_split(countries, ',')) AS piece FROM master_publisher WHERE countries IS NOT NULL)
SELECT DISTINCT id AS publisher_id, upper(regexp_replace(piece, '^\s+|\s+$', '', 'g')) AS country, is_active, publisher_status
FROM p WHERE regexp_replace(piece, '^\s+|\s+$', '', 'g') <> ''
