SELECT DISTINCT project_name, lower(source_name) AS platform, account_id, source_id
FROM ad_accounts
WHERE lower(source_name) IN ('social', 'search')
  AND project_name IS NOT NULL AND account_id IS NOT NULL AND source_id IS NOT NULL
