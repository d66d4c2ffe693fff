-- uses: deal_records, enum_items, enum_fields
WITH newest AS (
    SELECT project_id, id, feed, page_id, position FROM deal_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, id
                               ORDER BY date_modify DESC NULLS LAST, page_id DESC, position DESC) = 1
), labels AS (
    SELECT DISTINCT c.feed, page_id, position, dim_name, i.name
    FROM (SELECT *, unnest(CASE WHEN json_type = 'ARRAY' THEN text ->> '$[*]' ELSE [text] END) AS item FROM crm_cells) c
    JOIN enum_fields f ON lower(f.uf_id) = c.name
    JOIN enum_items i ON i.project_id = c.project_id AND lower(i.uf_id) = c.name AND i.id = c.item
)
SELECT project_id, id,
       string_agg(name, '|' ORDER BY name) FILTER (dim_name = 'dim_brand') AS brand,
       string_agg(name, '|' ORDER BY name) FILTER (dim_name = 'dim_model') AS model,
       string_agg(name, '|' ORDER BY name) FILTER (dim_name = 'dim_dealer') AS dealer,
       string_agg(name, '|' ORDER BY name) FILTER (dim_name = 'dim_city') AS city
FROM newest LEFT JOIN labels USING (feed, page_id, position)
GROUP BY ALL
