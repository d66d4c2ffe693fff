SELECT max((insert_date, ingest_seq))[2] AS ingest_seq, * EXCLUDE (ingest_seq, insert_date),
       max(insert_date) AS insert_date, count(*) AS copies
FROM leads_staging
GROUP BY ALL
