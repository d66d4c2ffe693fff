SELECT *,
       coalesce(start_date, TIMESTAMP '2023-01-01') AS load_start,
       coalesce(nullif(export_directory, ''), 'export') || '/' || project_name AS folder
FROM (SELECT DISTINCT * FROM crm_accounts WHERE project_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY project_id) = 1 AND project_name IS NOT NULL
