WITH stored AS (
    SELECT 'crm_pages' AS table_name, project_id AS project FROM crm_pages
    UNION ALL SELECT 'dictionary_pages', project_id FROM dictionary_pages
    UNION ALL SELECT 'deals_staging', project_id FROM deals_staging
    UNION ALL SELECT 'leads_staging', project_id FROM leads_staging
    UNION ALL SELECT 'stage_history_staging', project_id FROM stage_history_staging
    UNION ALL SELECT 'tasks_staging', project_id FROM tasks_staging
    UNION ALL SELECT 'task_history_staging', project_id FROM task_history_staging
    UNION ALL SELECT 'ad_pages', project_name FROM ad_pages
    UNION ALL SELECT 'ad_history', project_name FROM ad_history
    UNION ALL SELECT 'ad_history_files', project_name FROM ad_history_files
), departing_names AS (
    SELECT project_name FROM crm_accounts WHERE project_id IN ('7', '41') AND project_name IS NOT NULL
    EXCEPT
    SELECT project_name FROM crm_accounts WHERE project_id NOT IN ('7', '41')
), judged AS (
    SELECT *, if(table_name LIKE 'ad%', project IN (FROM departing_names), project IN ('7', '41')) AS departs
    FROM stored
)
SELECT table_name, project, count(*) AS rows_before, count(*) FILTER (departs) AS rows_handed_over,
       rows_before - rows_handed_over AS rows_left
FROM judged GROUP BY table_name, project
