-- uses: newest_complete_pages
SELECT project_id, feed, uf_id, item ->> '$.ID' AS id, item ->> '$.VALUE' AS name
FROM (SELECT *, unnest(json_extract(metadata, '$.items[*]')) AS item
      FROM (SELECT project_id, feed, unnest(json_keys(content)) AS uf_id,
                   unnest(json_extract(content, '$.*')) AS metadata
            FROM newest_complete_pages
            WHERE feed = 'dim_custom_fields'))
