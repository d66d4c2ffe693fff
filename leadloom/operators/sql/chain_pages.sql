-- uses: opened_crm_pages
WITH RECURSIVE links AS (
    SELECT project_id, feed, request_id, page_start, page_id, content,
           CAST(json_array_length(content) AS BIGINT) AS records,
           document ->> '$.next' AS next_text,
           try_cast(regexp_extract(next_text, '^-?\d+$') AS BIGINT) AS next,
           try_cast(regexp_extract(document ->> '$.total', '^-?\d+$') AS BIGINT) AS total
    FROM opened_crm_pages
    WHERE failure IS NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, feed, request_id, page_start ORDER BY page_id DESC) = 1
), walk AS (
    SELECT *, 0 AS step, CAST(0 AS BIGINT) AS records_before FROM links WHERE page_start = 0
    UNION ALL
    SELECT links.*, walk.step + 1, walk.records_before + walk.records
    FROM walk
    JOIN links ON links.project_id = walk.project_id AND links.feed = walk.feed AND links.request_id = walk.request_id
              AND links.page_start = walk.next
    WHERE walk.next > walk.page_start
)
SELECT *, CASE WHEN next_text IS NULL THEN 'end'
               WHEN step < max(step) OVER (PARTITION BY project_id, feed, request_id) THEN 'more'
               ELSE 'broken' END AS outcome
FROM walk
