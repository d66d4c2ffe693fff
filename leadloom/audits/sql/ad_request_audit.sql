-- uses: checked_ad_records
SELECT project_name, platform, account_id, source_id, request_id, attempts, failed_attempts,
       coalesce(found, 0) AS records, coalesce(bad, 0) AS malformed,
       CASE WHEN page_id IS NULL THEN 'failed' WHEN platform = 'social' AND found >= 1000 THEN 'at_limit'
            WHEN bad > 0 THEN 'bad_records' WHEN found IS NULL THEN 'empty' ELSE 'ok' END AS verdict
FROM (SELECT project_name, platform, account_id, source_id, request_id, count(*) AS attempts,
             count(*) FILTER (NOT is_good) AS failed_attempts, max(page_id) FILTER (is_good) AS page_id
      FROM opened_ad_pages
      GROUP BY ALL)
LEFT JOIN (SELECT page_id, count(*) AS found, count(*) FILTER (NOT is_well_formed) AS bad
           FROM checked_ad_records
           GROUP BY ALL) USING (page_id)
