-- uses: checked_ad_records, registered_ad_accounts
-- place sorts kept rows by ingest_seq, then added rows by page and position.
WITH marks AS (
    SELECT project_name, platform, account_id, source_id, coalesce(max(date), DATE '2022-01-01') AS mark
    FROM registered_ad_accounts LEFT JOIN ad_history USING (project_name, platform, account_id, source_id)
    GROUP BY ALL
), refetched AS (
    SELECT project_name, platform, account_id, source_id, mark AS date
    FROM marks JOIN opened_ad_pages USING (project_name, platform, account_id, source_id)
    WHERE is_good AND mark BETWEEN slice_start AND slice_end
), together AS (
    SELECT [0, ingest_seq, 0] AS place, * EXCLUDE (ingest_seq)
    FROM ad_history ANTI JOIN refetched USING (project_name, platform, account_id, source_id, date)
    WHERE platform IN ('social', 'search')
    UNION ALL BY NAME
    SELECT [1, page_id, position] AS place, * EXCLUDE (page_id, request_id, position, is_well_formed, mark)
    FROM checked_ad_records JOIN marks USING (project_name, platform, account_id, source_id)
    WHERE is_well_formed AND date BETWEEN mark AND DATE '2023-06-30'
)
SELECT min(place) AS place, * EXCLUDE (place) FROM together GROUP BY ALL
