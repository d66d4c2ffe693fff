-- uses: chain_pages, crm_objects, enabled_feeds
WITH requests AS (
    SELECT project_id, feed, request_id, min(slice_start) AS starts, max(slice_end) AS ends
    FROM crm_pages SEMI JOIN enabled_feeds USING (project_id, feed)
    WHERE feed IN ('fact_deals', 'fact_leads', 'deals_stage_history')
    GROUP BY ALL
    HAVING starts IS NOT NULL AND ends IS NOT NULL
), complete AS (
    SELECT project_id, feed, request_id, count(position) FILTER (bad_columns IS NULL) AS usable
    FROM chain_pages LEFT JOIN crm_objects USING (project_id, feed, page_id)
    GROUP BY ALL
    HAVING bool_or(outcome = 'end')
), decided AS (
    SELECT *, min(if(usable IS NULL, starts, NULL)) OVER (PARTITION BY project_id, feed) AS gap_start,
           usable IS NOT NULL AND coalesce(ends <= gap_start, true) AS is_loaded
    FROM requests LEFT JOIN complete USING (project_id, feed, request_id)
)
SELECT project_id, feed, gap_start, count(*) FILTER (is_loaded) AS requests_loaded,
       count(*) FILTER (NOT is_loaded) AS requests_held,
       CAST(coalesce(sum(usable) FILTER (is_loaded), 0) AS BIGINT) AS rows_loaded,
       max(ends) FILTER (is_loaded) AS loaded_until
FROM decided
GROUP BY ALL
