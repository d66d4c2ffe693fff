SELECT project_id, id AS task_id, max(changeddate) AS last_change, count(DISTINCT ufcrmtask) AS links
FROM tasks_staging t
WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM task_history_staging h
                  WHERE h.project_id = t.project_id AND h.task_id = t.id AND field_name = 'STATUS'
                      AND value_after = '5')
GROUP BY ALL
