-- uses: deal_records, enabled_marks
SELECT * EXCLUDE (ingest_seq) FROM deals_staging
UNION ALL
SELECT r.* EXCLUDE (feed, page_id, position), TIMESTAMP '2023-06-30 18:00:00'
FROM deal_records r JOIN enabled_marks USING (project_id, feed)
WHERE date_modify BETWEEN mark AND cutoff
