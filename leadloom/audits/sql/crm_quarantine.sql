-- uses: crm_objects
SELECT *
FROM (SELECT page_id, -1 AS position, feed, project_id, failure AS reason, NULL AS bad_columns
      FROM opened_crm_pages WHERE failure IS NOT NULL
      UNION ALL
      SELECT page_id, position, feed, project_id, 'not_object', NULL
      FROM crm_elements WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
      UNION ALL
      SELECT page_id, position, feed, project_id, 'bad_value', bad_columns
      FROM crm_objects WHERE bad_columns IS NOT NULL)
WHERE feed IN ('fact_deals', 'fact_leads', 'deals_stage_history', 'leads_stage_history', 'tasks')
