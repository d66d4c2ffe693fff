-- uses: chain_pages
SELECT project_id, feed, page_id, content
FROM chain_pages
QUALIFY request_id = max(if(outcome = 'end', request_id, NULL)) OVER (PARTITION BY project_id, feed)
