SELECT DISTINCT * EXCLUDE (ingest_seq, insert_date)
FROM deals_staging
WHERE id IS NOT NULL
QUALIFY date_modify = max(date_modify) OVER (PARTITION BY id) AND insert_date = max(insert_date) OVER (PARTITION BY id)
