-- uses: registered_projects
SELECT project_id, row_number() OVER (PARTITION BY project_id ORDER BY date_modify, id NULLS LAST, ingest_seq)
           AS change_no,
       id, date_modify, stage_id, ingest_seq
FROM deals_staging JOIN registered_projects USING (project_id)
WHERE date_modify BETWEEN load_start AND TIMESTAMP '2023-06-30 15:00:00'
