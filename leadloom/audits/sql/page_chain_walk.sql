-- uses: chain_pages
SELECT project_id, feed, request_id, step, page_id, page_start, records, records_before, outcome
FROM chain_pages SEMI JOIN crm_pages USING (feed, page_id)
