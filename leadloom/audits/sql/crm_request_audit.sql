-- uses: chain_pages
SELECT project_id, feed, request_id, attempts, failed_attempts,
       coalesce(pages, 0) AS chain_pages, CAST(coalesce(found, 0) AS BIGINT) AS records, announced,
       CASE WHEN pages IS NULL THEN 'failed' WHEN NOT is_complete THEN 'cut_short'
            WHEN announced <> found THEN 'count_mismatch' ELSE 'ok' END AS verdict
FROM (SELECT project_id, feed, request_id, count(*) AS attempts, count(failure) AS failed_attempts
      FROM opened_crm_pages SEMI JOIN crm_pages USING (feed, page_id)
      GROUP BY ALL)
LEFT JOIN (SELECT project_id, feed, request_id, count(*) AS pages, sum(records) AS found,
                  max(total) FILTER (step = 0) AS announced, bool_or(outcome = 'end') AS is_complete
           FROM chain_pages
           GROUP BY ALL) USING (project_id, feed, request_id)
