WITH pointers AS (
    SELECT 'deal_lead' AS relation, 'lead' AS target, project_id, CAST(lead_id AS VARCHAR) AS id FROM deals_staging
    UNION ALL SELECT 'event_deal', 'deal', project_id, owner_id FROM stage_history_staging
    UNION ALL SELECT 'task_deal', 'deal', project_id, ufcrmtask[3:] FROM tasks_staging
    WHERE starts_with(ufcrmtask, 'D_')
    UNION ALL SELECT 'task_lead', 'lead', project_id, ufcrmtask[3:] FROM tasks_staging
    WHERE starts_with(ufcrmtask, 'L_')
    UNION ALL SELECT 'history_task', 'task', project_id, CAST(task_id AS VARCHAR) FROM task_history_staging
), present AS (
    SELECT 'deal' AS target, project_id, CAST(id AS VARCHAR) AS id FROM deals_staging
    UNION SELECT 'lead', project_id, CAST(id AS VARCHAR) FROM leads_staging
    UNION SELECT 'task', project_id, CAST(id AS VARCHAR) FROM tasks_staging
)
SELECT relation, project_id, id AS missing_id, count(*) AS referring_rows,
       bool_or(EXISTS (SELECT 1 FROM present o WHERE o.target = p.target AND o.id = p.id)) AS in_other_project
FROM pointers p ANTI JOIN present USING (target, project_id, id)
WHERE id IS NOT NULL
GROUP BY relation, project_id, id
