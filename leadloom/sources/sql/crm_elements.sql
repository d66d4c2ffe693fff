-- uses: opened_crm_pages
SELECT feed, page_id, project_id, task_id, fetched_at,
       CAST(unnest(range(CAST(json_array_length(content) AS BIGINT))) AS INTEGER) AS position,
       unnest(json_extract(content, '$[*]')) AS record
FROM opened_crm_pages
WHERE failure IS NULL
