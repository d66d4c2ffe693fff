WITH staged AS (
    SELECT 'deal' AS entity, project_id, id, ingest_seq, date_modify, insert_date FROM deals_staging
    UNION ALL SELECT 'lead', project_id, id, ingest_seq, date_modify, insert_date FROM leads_staging
), compared AS (
    SELECT s.*, s.id IS NOT NULL AND s.date_modify IS NOT NULL AS is_usable,
           bool_or(e.date_modify = s.date_modify) AS is_refetched,
           bool_or(e.date_modify > s.date_modify) AS is_out_of_order
    FROM staged s
    LEFT JOIN staged e ON e.entity = s.entity AND e.project_id = s.project_id AND e.id = s.id
        AND e.ingest_seq < s.ingest_seq
    GROUP BY ALL
)
SELECT entity, project_id, CAST(insert_date AS DATE) AS load_date, count(*) AS staged_rows,
       count(*) FILTER (NOT is_usable) AS unusable_rows, count(*) FILTER (is_refetched) AS refetched_rows,
       count(*) FILTER (is_out_of_order) AS out_of_order_rows,
       max(date_sub('second', date_modify, insert_date)) FILTER (is_usable) AS max_lag_seconds
FROM compared
GROUP BY ALL
