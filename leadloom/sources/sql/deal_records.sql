-- uses: crm_objects
SELECT feed, page_id, position,
       try_cast(fields['id'] AS BIGINT) AS id, fields['stage_id'] AS stage_id, fields['opportunity'] AS opportunity,
       try_cast(fields['lead_id'] AS BIGINT) AS lead_id,
       try_cast(fields['date_create'] AS TIMESTAMP) AS date_create,
       try_cast(fields['date_modify'] AS TIMESTAMP) AS date_modify,
       fields['category_id'] AS category_id, fields['utm_source'] AS utm_source, project_id
FROM crm_objects
WHERE feed = 'fact_deals' AND bad_columns IS NULL
