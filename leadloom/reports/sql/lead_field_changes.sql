WITH changes AS (
    SELECT * EXCLUDE (ingest_seq, insert_date)
             REPLACE (strftime(date_create, '%Y-%m-%dT%H:%M:%S') AS date_create,
                      strftime(date_closed, '%Y-%m-%dT%H:%M:%S') AS date_closed,
                      CAST(assigned_by_id AS VARCHAR) AS assigned_by_id,
                      CAST(created_by_id AS VARCHAR) AS created_by_id)
    FROM leads_staging
    WHERE id IS NOT NULL AND date_modify IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, id, date_modify ORDER BY insert_date DESC, ingest_seq DESC) = 1
)
SELECT project_id, id, date_modify, field, lag(new_value) OVER history AS old_value, new_value, modify_by_id
FROM changes UNPIVOT INCLUDE NULLS (new_value FOR field IN (COLUMNS(* EXCLUDE (project_id, id, date_modify,
                                                                               modify_by_id))))
WINDOW history AS (PARTITION BY project_id, id, field ORDER BY date_modify)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
