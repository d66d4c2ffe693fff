-- uses: crm_members
-- The last key of each lower-cased name in a record, and whether its column's type can read it.
SELECT *, lower(key) AS name,
       coalesce(text <> '' AND CASE
           WHEN (feed || '.' || lower(key)) IN (
               'fact_deals.id', 'fact_deals.lead_id', 'fact_leads.id', 'fact_leads.assigned_by_id',
               'fact_leads.created_by_id', 'fact_leads.modify_by_id', 'tasks.id', 'dim_status.id', 'users.id',
               'dim_deals_categories.sort')
           THEN NOT regexp_full_match(text, '-?\d+') OR try_cast(text AS BIGINT) IS NULL
           WHEN (feed || '.' || lower(key)) = 'dim_deals_categories.entitytypeid'
           THEN NOT regexp_full_match(text, '-?\d+') OR try_cast(text AS INTEGER) IS NULL
           WHEN (feed || '.' || lower(key)) IN (
               'fact_deals.date_create', 'fact_deals.date_modify', 'fact_leads.date_create', 'fact_leads.date_modify',
               'fact_leads.date_closed', 'deals_stage_history.created_time', 'leads_stage_history.created_time',
               'tasks.changeddate')
           THEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') IS DISTINCT FROM text
       END, false) AS is_unreadable
FROM crm_members
QUALIFY row_number() OVER (PARTITION BY feed, page_id, position, lower(key) ORDER BY key_no DESC) = 1
