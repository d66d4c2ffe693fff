-- uses: enum_items, enum_fields, enabled_feeds
SELECT project_id, dim_name, uf_id, id, name
FROM enum_items JOIN enum_fields USING (uf_id) SEMI JOIN enabled_feeds USING (project_id, feed)
