-- uses: crm_full_run, lead_stage_history_load, task_links_load, crm_elements, enabled_feeds
-- uses: user_dictionary_refresh, enum_dimensions_refresh, custom_fields_load
WITH still_open AS (
    SELECT project_id, id AS task_id FROM task_links_load
    EXCEPT
    SELECT project_id, task_id FROM task_history_staging WHERE field_name = 'STATUS' AND value_after = '5'
), task_changes AS (
    SELECT project_id, task_id, created_date, field_name, value_before, value_after FROM task_history_staging
    UNION
    SELECT project_id, task_id, try_strptime(record ->> '$.createdDate', '%d.%m.%Y %H:%M:%S') AS created,
           record ->> '$.field', record ->> '$.value.from', record ->> '$.value.to'
    FROM crm_elements
    SEMI JOIN enabled_feeds USING (project_id, feed)
    SEMI JOIN still_open USING (project_id, task_id)
    WHERE feed = 'tasks_history' AND created IS NOT NULL
), exported AS (
    SELECT project_id, 'leads_stage_history' AS table_name, id, created_time AS change_time FROM lead_stage_history_load
    UNION ALL SELECT project_id, 'tasks', CAST(id AS VARCHAR), changeddate FROM task_links_load
    UNION ALL SELECT project_id, 'tasks_history', CAST(task_id AS VARCHAR), created_date FROM task_changes
    UNION ALL SELECT project_id, 'users', CAST(id AS VARCHAR), NULL FROM user_dictionary_refresh
    UNION ALL SELECT project_id, 'dim_custom_fields', id, NULL FROM enum_dimensions_refresh
    UNION ALL SELECT project_id, feed[6:] || '_custom_fields', CAST(id AS VARCHAR), date_modify FROM custom_fields_load
)
SELECT * EXCLUDE (rows_loaded) FROM crm_full_run
UNION ALL
SELECT project_id, table_name, count(exported.table_name), count(DISTINCT nullif(id, '')),
       date_trunc('second', max(change_time))
FROM (SELECT project_id, unnest(['leads_stage_history', 'tasks', 'tasks_history', 'users', 'dim_custom_fields',
                                 'deals_custom_fields', 'leads_custom_fields']) AS table_name
      FROM registered_projects)
LEFT JOIN exported USING (project_id, table_name)
GROUP BY ALL
