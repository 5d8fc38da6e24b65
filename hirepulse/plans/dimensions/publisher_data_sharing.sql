-- One row per entry of each publisher's data-sharing JSON array.
WITH p AS (
  SELECT id, data_sharing FROM master_publisher
  WHERE data_sharing IS NOT NULL AND json_valid(data_sharing) AND json_type(data_sharing) = 'ARRAY'
), e AS (SELECT id, unnest(range(CAST(json_array_length(data_sharing) AS BIGINT))) AS pos, data_sharing FROM p)
SELECT id AS publisher_id, CAST(pos AS INTEGER) AS position,
       TRY_CAST(json_extract(data_sharing, '$[' || pos || '].id') AS BIGINT) AS shared_id,
       json_extract_string(data_sharing, '$[' || pos || '].companyName') AS company_name
FROM e
