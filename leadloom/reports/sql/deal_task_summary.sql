-- uses: latest_deals
SELECT d.project_id, d.id, d.stage_id, count(DISTINCT t.id) AS tasks,
       count(DISTINCT t.id) - count(DISTINCT t.id) FILTER (field_name = 'STATUS' AND value_after = '5') AS open_tasks,
       count(*) FILTER (field_name = 'DEADLINE') AS deadline_changes,
       max(created_date) FILTER (field_name = 'STATUS' AND value_after = '5') AS last_closed
FROM latest_deals d
LEFT JOIN (SELECT DISTINCT project_id, id, ufcrmtask FROM tasks_staging) t
       ON t.project_id = d.project_id AND t.ufcrmtask = 'D_' || d.id
LEFT JOIN (SELECT DISTINCT * FROM task_history_staging) h ON h.project_id = t.project_id AND h.task_id = t.id
GROUP BY ALL
