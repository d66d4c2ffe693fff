SELECT DISTINCT * EXCLUDE (insert_date) FROM stage_history_staging
