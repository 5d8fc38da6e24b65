-- Row count of each dimension table written to the catalog.
SELECT 'job' AS table_name, count(*) AS row_count FROM job
UNION ALL SELECT 'company', count(*) FROM company
UNION ALL SELECT 'master_publisher', count(*) FROM master_publisher
UNION ALL SELECT 'job_group', count(*) FROM job_group
UNION ALL SELECT 'application', count(*) FROM application
