-- uses: crm_objects, enabled_feeds
WITH kept AS (
    SELECT feed, project_id, page_id, position, try_cast(fields['id'] AS BIGINT) AS id,
           try_cast(fields['date_modify'] AS TIMESTAMP) AS date_modify,
           url AS domain, CAST(account_id AS VARCHAR) AS user_name
    FROM crm_objects JOIN enabled_feeds USING (project_id, feed)
    WHERE feed IN ('fact_deals', 'fact_leads')
      AND NOT list_has_any(string_split(coalesce(bad_columns, ''), ','), ['id', 'date_modify'])
      AND id IS NOT NULL AND date_modify BETWEEN load_start AND TIMESTAMP '2023-06-30 15:00:00'
), members AS (
    SELECT feed, page_id, position, key, json_type, text FROM crm_members
    WHERE key NOT IN ('project_id', 'domain', 'user_name')
    QUALIFY row_number() OVER (PARTITION BY feed, page_id, position, key ORDER BY key_no DESC) = 1
    UNION ALL
    SELECT feed, page_id, position, unnest(['project_id', 'domain', 'user_name']), 'VARCHAR',
           unnest([project_id, domain, user_name])
    FROM kept
)
SELECT feed, project_id, id, key AS field, text AS value, date_modify, domain, user_name
FROM kept JOIN members USING (feed, page_id, position)
WHERE if(json_type = 'VARCHAR', text <> '',
         text NOT IN ('false', '[]', '{}') AND try_cast(text AS DOUBLE) IS DISTINCT FROM 0)
