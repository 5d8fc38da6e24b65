-- Job, campaign and group key pools with repeats kept.
SELECT 'job' AS pool, id AS value FROM job
UNION ALL SELECT 'campaign', campaign_id FROM job WHERE campaign_id IS NOT NULL
UNION ALL SELECT 'group', group_id FROM job WHERE group_id IS NOT NULL
