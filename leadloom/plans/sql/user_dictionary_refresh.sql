-- uses: dictionary_entries, enabled_feeds
SELECT try_cast(fields['id'] AS BIGINT) AS id, fields['name'] AS name, fields['last_name'] AS last_name,
       uf_department, project_id, TIMESTAMP '2023-06-30 18:00:00' AS insert_date
FROM dictionary_entries
SEMI JOIN enabled_feeds USING (project_id, feed)
LEFT JOIN (SELECT feed, page_id, position, list_aggregate(text ->> '$[*]', 'string_agg', ',') AS uf_department
           FROM crm_cells
           WHERE name = 'uf_department' AND json_type = 'ARRAY') USING (feed, page_id, position)
WHERE feed = 'users'
