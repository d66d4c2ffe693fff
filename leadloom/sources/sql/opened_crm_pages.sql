-- Change pages and dictionary pages together; a page is identified by its feed and page_id.
SELECT *,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'http_status'
            WHEN document IS NULL THEN 'invalid_json'
            WHEN json_type(content) IS DISTINCT FROM if(feed = 'dim_custom_fields', 'OBJECT', 'ARRAY') THEN 'no_records'
       END AS failure
FROM (SELECT *,
             CASE WHEN json_valid(body) THEN body END AS document,
             json_extract(document, CASE WHEN feed LIKE '%_stage_history' THEN '$.result.items'
                                         WHEN feed = 'dim_deals_categories' THEN '$.result.categories'
                                         ELSE '$.result' END) AS content
      FROM (SELECT * FROM crm_pages UNION ALL BY NAME SELECT * FROM dictionary_pages))
