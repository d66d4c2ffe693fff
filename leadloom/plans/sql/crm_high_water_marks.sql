-- uses: registered_projects
WITH changes AS (
    SELECT project_id, 'fact_deals' AS feed, date_modify AS change_time FROM deals_staging
    UNION ALL SELECT project_id, 'fact_leads', date_modify FROM leads_staging
    UNION ALL SELECT project_id, 'deals_stage_history', created_time FROM stage_history_staging
    UNION ALL SELECT project_id, 'tasks', changeddate FROM tasks_staging
)
SELECT project_id, feed, coalesce(staged, 0) AS staged_rows, coalesce(newest, load_start) AS mark,
       CASE WHEN newest IS NOT NULL THEN 'staging' WHEN start_date IS NOT NULL THEN 'registry' ELSE 'default' END
           AS mark_source,
       date_sub('second', mark, TIMESTAMP '2023-06-30 15:00:00') AS lag_seconds
FROM (SELECT *, unnest(['fact_deals', 'fact_leads', 'deals_stage_history', 'tasks']) AS feed FROM registered_projects)
LEFT JOIN (SELECT project_id, feed, count(*) AS staged, max(change_time) AS newest FROM changes GROUP BY ALL)
     USING (project_id, feed)
