SELECT min(ingest_seq) AS ingest_seq, * EXCLUDE (ingest_seq) FROM ad_history GROUP BY ALL
