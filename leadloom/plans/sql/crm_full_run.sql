-- uses: deals_delta_load, leads_delta_load, stage_history_delta_load
-- uses: status_dictionary_refresh, category_dictionary_refresh
WITH exported AS (
    SELECT project_id, 'fact_deals' AS feed, CAST(id AS VARCHAR) AS id, date_modify AS change_time
    FROM (SELECT DISTINCT * FROM deals_delta_load WHERE id IS NOT NULL
          QUALIFY date_modify = max(date_modify) OVER (PARTITION BY id) AND insert_date = max(insert_date)
              OVER (PARTITION BY id))
    UNION ALL
    SELECT project_id, 'fact_leads', CAST(id AS VARCHAR), date_modify
    FROM (SELECT DISTINCT * FROM leads_delta_load WHERE id IS NOT NULL
          QUALIFY date_modify = max(date_modify) OVER (PARTITION BY id) AND insert_date = max(insert_date)
              OVER (PARTITION BY id))
    UNION ALL
    SELECT project_id, 'deals_stage_history', id, created_time
    FROM (SELECT DISTINCT * EXCLUDE (insert_date) FROM stage_history_delta_load)
    UNION ALL SELECT project_id, 'dim_status', CAST(id AS VARCHAR), NULL FROM status_dictionary_refresh
    UNION ALL SELECT project_id, 'dim_deals_categories', id, NULL FROM category_dictionary_refresh
), staged AS (
    SELECT project_id, 'fact_deals' AS feed FROM deals_delta_load
    UNION ALL SELECT project_id, 'fact_leads' FROM leads_delta_load
    UNION ALL SELECT project_id, 'deals_stage_history' FROM stage_history_delta_load
)
SELECT project_id, feed AS table_name, coalesce(written, 0) AS row_count, coalesce(ids, 0) AS distinct_ids,
       newest_change,
       if(feed LIKE 'dim%', row_count, coalesce(staged_after, 0) - staged_rows) AS rows_loaded
FROM (SELECT project_id, unnest(['fact_deals', 'fact_leads', 'deals_stage_history', 'dim_status',
                                 'dim_deals_categories']) AS feed
      FROM registered_projects)
LEFT JOIN (SELECT project_id, feed, count(*) AS written, count(DISTINCT nullif(id, '')) AS ids,
                  max(change_time) AS newest_change
           FROM exported GROUP BY ALL) USING (project_id, feed)
LEFT JOIN (SELECT project_id, feed, count(*) AS staged_after FROM staged GROUP BY ALL) USING (project_id, feed)
LEFT JOIN crm_high_water_marks USING (project_id, feed)
