-- uses: latest_deals
SELECT * EXCLUDE (ingest_seq, insert_date, amount, is_won)
FROM latest_deals
JOIN (SELECT project_id, id, count(*) AS staged_rows FROM deals_staging GROUP BY ALL) USING (project_id, id)
