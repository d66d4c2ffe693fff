-- uses: latest_deals, deal_records, enabled_feeds
WITH stored AS (
    SELECT * EXCLUDE (ingest_seq, insert_date, amount, is_won) FROM latest_deals
), winners AS (
    SELECT * EXCLUDE (feed, page_id, position)
    FROM deal_records SEMI JOIN enabled_feeds USING (project_id, feed)
    WHERE id IS NOT NULL AND date_modify IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, id ORDER BY date_modify DESC, page_id DESC, position DESC) = 1
), changes AS (
    SELECT w.*, if(s.id IS NULL, 'inserted', 'updated') AS action
    FROM (SELECT * FROM winners EXCEPT SELECT * FROM stored) w
    LEFT JOIN stored s ON s.project_id = w.project_id AND s.id = w.id
    WHERE s.date_modify IS NULL OR s.date_modify <= w.date_modify
)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN changes USING (project_id, id)
