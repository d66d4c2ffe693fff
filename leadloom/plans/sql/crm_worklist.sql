-- uses: enabled_feeds
SELECT project_id, feed, load_mode, target_table, delta_field, entity_type_id, folder
FROM enabled_feeds
JOIN (VALUES ('fact_deals', 'delta', 'fact_deals_tmp', 'DATE_MODIFY', NULL),
             ('fact_leads', 'delta', 'fact_leads_tmp', 'DATE_MODIFY', NULL),
             ('deals_stage_history', 'delta', 'deals_stage_history_tmp', 'CREATED_TIME', 2),
             ('dim_status', 'replace', 'dim_status', NULL, NULL),
             ('dim_deals_categories', 'replace', 'dim_deals_categories', NULL, 2))
     AS core(feed, load_mode, target_table, delta_field, entity_type_id) USING (feed)
