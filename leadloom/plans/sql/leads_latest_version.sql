-- uses: latest_leads
SELECT * EXCLUDE (ingest_seq, insert_date)
FROM latest_leads
JOIN (SELECT project_id, id, count(*) AS staged_rows FROM leads_staging GROUP BY ALL) USING (project_id, id)
