-- uses: crm_objects, enabled_marks
SELECT * FROM tasks_staging
UNION ALL
SELECT try_cast(fields['id'] AS BIGINT), try_cast(fields['changeddate'] AS TIMESTAMP) AS changed,
       unnest(record ->> '$.ufCrmTask[*]'), project_id, TIMESTAMP '2023-06-30 18:00:00'
FROM crm_objects
JOIN crm_elements USING (project_id, feed, page_id, position)
JOIN enabled_marks USING (project_id, feed)
WHERE feed = 'tasks' AND bad_columns IS NULL AND changed BETWEEN mark AND cutoff
