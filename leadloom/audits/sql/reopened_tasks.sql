SELECT project_id, task_id,
       max(if(value_after = '5', created_date, NULL)) OVER task AS last_closed,
       created_date AS last_change, value_after AS status
FROM task_history_staging
WHERE field_name = 'STATUS' AND value_after IS NOT NULL
WINDOW task AS (PARTITION BY project_id, task_id)
QUALIFY row_number() OVER (task ORDER BY created_date DESC, value_after DESC) = 1 AND created_date > last_closed
