-- uses: crm_objects, newest_complete_pages, enabled_feeds
WITH readable AS (
    SELECT project_id, page_id, position, load_start, fields,
           try_cast(fields['id'] AS BIGINT) AS id, try_cast(fields['time_spent'] AS INTEGER) AS time_spent,
           try_cast(fields['date_modify'] AS TIMESTAMP) AS date_modify
    FROM crm_objects JOIN enabled_feeds USING (project_id, feed)
    WHERE feed = 'fact_deals' AND regexp_full_match(fields['id'], '-?\d+') AND id IS NOT NULL
      AND (coalesce(fields['time_spent'], '') = ''
           OR regexp_full_match(fields['time_spent'], '-?\d+') AND time_spent IS NOT NULL)
      AND list_bool_and([coalesce(strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S'), '') = coalesce(cell, '')
                         FOR cell IN [fields['closedate'], fields['uf_deadline'], fields['date_modify']]])
), funnels AS (
    SELECT project_id, fields['id'] AS funnel_id, min(nullif(fields['name'], '')) AS category_name
    FROM crm_objects SEMI JOIN newest_complete_pages USING (feed, page_id)
    SEMI JOIN enabled_feeds USING (project_id, feed)
    WHERE feed = 'dim_deals_categories' AND funnel_id <> ''
    GROUP BY ALL
)
SELECT readable.project_id, id, nullif(fields['title'], '') AS title, nullif(fields['currency_id'], '') AS currency_id,
       nullif(fields['category_id'], '') AS category_id, category_name, time_spent,
       try_cast(fields['closedate'] AS TIMESTAMP) AS closedate,
       try_cast(fields['uf_deadline'] AS TIMESTAMP) AS uf_deadline, date_modify
FROM readable LEFT JOIN funnels ON funnels.project_id = readable.project_id AND funnel_id = fields['category_id']
WHERE date_modify BETWEEN load_start AND TIMESTAMP '2023-06-30 15:00:00'
QUALIFY row_number() OVER (PARTITION BY readable.project_id, id
                           ORDER BY date_modify DESC, page_id DESC, position DESC) = 1
