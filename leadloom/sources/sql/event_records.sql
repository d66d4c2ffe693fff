-- uses: crm_objects
SELECT feed, page_id, position, fields['id'] AS id, fields['type_id'] AS type_id, fields['owner_id'] AS owner_id,
       try_cast(fields['created_time'] AS TIMESTAMP) AS created_time, fields['category_id'] AS category_id,
       fields['stage_semantic_id'] AS stage_semantic_id, fields['stage_id'] AS stage_id, project_id
FROM crm_objects
WHERE feed LIKE '%_stage_history' AND bad_columns IS NULL
