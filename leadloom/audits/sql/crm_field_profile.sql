-- uses: crm_members
SELECT project_id, feed, field, kind AS json_type, count(*) AS occurrences, count(DISTINCT key) AS spellings,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       field IN ('project_id', 'id', 'opportunity', 'date_create', 'date_modify', 'utm_source')
       OR if(feed = 'fact_deals',
             field IN ('stage_id', 'lead_id', 'category_id'),
             field IN ('title', 'name', 'second_name', 'last_name', 'company_title', 'company_id', 'contact_id',
                       'is_return_customer', 'birthdate', 'status_id', 'status_description', 'comments',
                       'is_manual_opportunity', 'assigned_by_id', 'created_by_id', 'modify_by_id', 'date_closed',
                       'opened', 'utm_medium', 'utm_campaign', 'utm_content', 'utm_term')) AS is_loaded
FROM (SELECT * EXCLUDE (json_type), lower(key) AS field,
             CASE WHEN json_type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type)
                  WHEN json_type = 'VARCHAR' THEN 'string' ELSE 'number' END AS kind
      FROM crm_members
      WHERE feed IN ('fact_deals', 'fact_leads'))
GROUP BY project_id, feed, field, kind
