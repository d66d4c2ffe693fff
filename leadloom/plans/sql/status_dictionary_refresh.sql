-- uses: dictionary_entries, enabled_feeds
SELECT try_cast(fields['id'] AS BIGINT) AS id, fields['entity_id'] AS entity_id, fields['status_id'] AS status_id,
       fields['name'] AS name, fields['sort'] AS sort, fields['category_id'] AS category_id,
       project_id, TIMESTAMP '2023-06-30 18:00:00' AS insert_date
FROM dictionary_entries SEMI JOIN enabled_feeds USING (project_id, feed)
WHERE feed = 'dim_status'
