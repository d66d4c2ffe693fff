-- uses: registered_projects
SELECT *
FROM (SELECT *, unnest(['fact_deals', 'fact_leads', 'deals_stage_history', 'leads_stage_history', 'tasks',
                        'tasks_history', 'dim_status', 'dim_deals_categories', 'users', 'dim_custom_fields']) AS feed
      FROM registered_projects)
WHERE NOT list_contains(string_split(replace(coalesce(exception_tables, ''), ' ', ''), ','), feed)
