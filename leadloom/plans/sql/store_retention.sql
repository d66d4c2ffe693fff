WITH rounds AS (
    SELECT CAST(range AS INTEGER) AS round_no, TIMESTAMP '2023-05-26 18:00:00' + range * INTERVAL 7 DAYS AS round_time
    FROM range(1, 6)
), published AS (
    SELECT 'fact_deals' AS table_name, round_no, project_id AS project
    FROM (SELECT DISTINCT * EXCLUDE (ingest_seq) FROM deals_staging JOIN rounds ON insert_date <= round_time
          WHERE id IS NOT NULL
          WINDOW versions AS (PARTITION BY round_no, id)
          QUALIFY date_modify = max(date_modify) OVER versions AND insert_date = max(insert_date) OVER versions)
    UNION ALL
    SELECT 'fact_leads', round_no, project_id
    FROM (SELECT DISTINCT * EXCLUDE (ingest_seq) FROM leads_staging JOIN rounds ON insert_date <= round_time
          WHERE id IS NOT NULL
          WINDOW versions AS (PARTITION BY round_no, id)
          QUALIFY date_modify = max(date_modify) OVER versions AND insert_date = max(insert_date) OVER versions)
    UNION ALL
    SELECT 'deals_stage_history', round_no, project_id
    FROM (SELECT DISTINCT * EXCLUDE (insert_date) FROM stage_history_staging JOIN rounds ON insert_date <= round_time)
    UNION ALL
    SELECT 'ad_history', round_no, project_name
    FROM (SELECT DISTINCT * EXCLUDE (ingest_seq) FROM ad_history JOIN rounds ON date IS NULL OR date <= round_time)
)
SELECT table_name, round_no, project, count(*) AS row_count, if(freed_in IS NULL, count(*), 0) AS rows_left, freed_in
FROM (SELECT *, CASE WHEN round_no = 5 OR (table_name, round_no) = ('fact_deals', 2) THEN NULL
                     WHEN (table_name, round_no) = ('ad_history', 1) THEN 4
                     ELSE round_no + 1 END AS freed_in
      FROM published)
GROUP BY table_name, round_no, project, freed_in
