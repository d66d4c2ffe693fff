-- uses: event_records, enabled_marks
SELECT * FROM stage_history_staging
UNION ALL
SELECT r.* EXCLUDE (feed, page_id, position), TIMESTAMP '2023-06-30 18:00:00'
FROM event_records r JOIN enabled_marks USING (project_id, feed)
WHERE feed = 'deals_stage_history' AND created_time BETWEEN mark AND cutoff
