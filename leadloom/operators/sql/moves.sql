SELECT *,
       CAST(row_number() OVER deal AS INTEGER) AS move_no,
       lead(stage_id) OVER deal AS next_stage,
       lead(stage_semantic_id) OVER deal AS next_semantic,
       lead(created_time) OVER deal AS next_time,
       date_sub('second', created_time, next_time) AS seconds
FROM (SELECT DISTINCT project_id, owner_id, created_time, try_cast(regexp_extract(id, '^-?\d+$') AS BIGINT) AS event_no,
                      stage_id, stage_semantic_id
      FROM stage_history_staging)
WHERE COLUMNS(*) IS NOT NULL
WINDOW deal AS (PARTITION BY project_id, owner_id ORDER BY created_time, event_no, stage_id, stage_semantic_id)
