-- uses: dictionary_entries, enabled_feeds
SELECT fields['id'] AS id, fields['name'] AS name, try_cast(fields['sort'] AS BIGINT) AS sort,
       try_cast(fields['entitytypeid'] AS INTEGER) AS entitytypeid,
       project_id, TIMESTAMP '2023-06-30 18:00:00' AS insert_date
FROM dictionary_entries SEMI JOIN enabled_feeds USING (project_id, feed)
WHERE feed = 'dim_deals_categories'
