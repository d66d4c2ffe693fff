-- uses: event_records, enabled_marks
SELECT DISTINCT r.* EXCLUDE (feed, page_id, position)
FROM event_records r JOIN enabled_marks USING (project_id, feed)
WHERE feed = 'leads_stage_history' AND created_time BETWEEN mark AND cutoff
