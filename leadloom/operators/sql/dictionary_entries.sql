-- uses: crm_objects, newest_complete_pages
SELECT * FROM crm_objects SEMI JOIN newest_complete_pages USING (feed, page_id) WHERE bad_columns IS NULL
