-- uses: checked_ad_records
WITH days AS (
    SELECT project_name, platform, account_id, source_id, date
    FROM (SELECT project_name, platform, account_id, source_id, max(date) AS date FROM ad_history GROUP BY ALL)
    JOIN opened_ad_pages USING (project_name, platform, account_id, source_id)
    WHERE is_good AND date BETWEEN slice_start AND slice_end
), sides AS (
    SELECT * EXCLUDE (ingest_seq), false AS is_new FROM ad_history
    UNION BY NAME
    SELECT * EXCLUDE (page_id, request_id, position, is_well_formed), true AS is_new
    FROM checked_ad_records WHERE is_well_formed
), sums AS (
    SELECT project_name, platform, account_id, source_id, ad_id, date,
           CAST(sum(coalesce(clicks, 0)) FILTER (NOT is_new) AS BIGINT) AS old_clicks,
           CAST(sum(coalesce(clicks, 0)) FILTER (is_new) AS BIGINT) AS new_clicks,
           CAST(sum(coalesce(spend, 0)) FILTER (NOT is_new) AS DECIMAL(29, 6)) AS old_spend,
           CAST(sum(coalesce(spend, 0)) FILTER (is_new) AS DECIMAL(29, 6)) AS new_spend
    FROM sides SEMI JOIN days USING (project_name, platform, account_id, source_id, date)
    GROUP BY ALL
)
SELECT *, CASE WHEN old_clicks IS NULL THEN 'added' WHEN new_clicks IS NULL THEN 'removed'
               WHEN old_clicks = new_clicks AND old_spend = new_spend THEN 'same' ELSE 'restated' END AS change
FROM sums
