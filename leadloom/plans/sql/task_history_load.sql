-- uses: crm_elements, enabled_feeds, open_tasks
SELECT project_id, task_id, created_date, field_name, value_before, value_after FROM task_history_staging
UNION
SELECT project_id, task_id, try_strptime(record ->> '$.createdDate', '%d.%m.%Y %H:%M:%S') AS created,
       record ->> '$.field', record ->> '$.value.from', record ->> '$.value.to'
FROM crm_elements
SEMI JOIN enabled_feeds USING (project_id, feed)
SEMI JOIN open_tasks USING (project_id, task_id)
WHERE feed = 'tasks_history' AND created IS NOT NULL
