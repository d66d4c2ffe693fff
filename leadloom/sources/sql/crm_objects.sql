-- uses: crm_elements, crm_cells
SELECT feed, page_id, position, project_id, fields, bad_columns
FROM crm_elements
LEFT JOIN (SELECT feed, page_id, position,
                  map_from_entries(list({'key': name, 'value': text})) AS fields,
                  string_agg(name, ',' ORDER BY name) FILTER (is_unreadable) AS bad_columns
           FROM crm_cells
           GROUP BY ALL) USING (feed, page_id, position)
WHERE json_type(record) = 'OBJECT'
