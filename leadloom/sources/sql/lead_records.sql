-- uses: crm_objects
SELECT feed, page_id, position,
       try_cast(fields['id'] AS BIGINT) AS id, fields['title'] AS title, fields['name'] AS name,
       fields['second_name'] AS second_name, fields['last_name'] AS last_name,
       fields['company_title'] AS company_title, fields['company_id'] AS company_id,
       fields['contact_id'] AS contact_id, fields['is_return_customer'] AS is_return_customer,
       fields['birthdate'] AS birthdate, fields['status_id'] AS status_id,
       fields['status_description'] AS status_description, fields['comments'] AS comments,
       fields['opportunity'] AS opportunity, fields['is_manual_opportunity'] AS is_manual_opportunity,
       try_cast(fields['assigned_by_id'] AS BIGINT) AS assigned_by_id,
       try_cast(fields['created_by_id'] AS BIGINT) AS created_by_id,
       try_cast(fields['modify_by_id'] AS BIGINT) AS modify_by_id,
       try_cast(fields['date_create'] AS TIMESTAMP) AS date_create,
       try_cast(fields['date_modify'] AS TIMESTAMP) AS date_modify,
       try_cast(fields['date_closed'] AS TIMESTAMP) AS date_closed,
       fields['opened'] AS opened, fields['utm_source'] AS utm_source, fields['utm_medium'] AS utm_medium,
       fields['utm_campaign'] AS utm_campaign, fields['utm_content'] AS utm_content, fields['utm_term'] AS utm_term,
       project_id
FROM crm_objects
WHERE feed = 'fact_leads' AND bad_columns IS NULL
