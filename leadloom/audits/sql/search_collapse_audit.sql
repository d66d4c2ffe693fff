-- uses: checked_ad_records
WITH answers AS (
    SELECT max(page_id) AS page_id FROM opened_ad_pages
    WHERE platform = 'search' AND is_good
    GROUP BY project_name, account_id, source_id, request_id
), copies AS (
    SELECT *, row_number() OVER (PARTITION BY project_name, account_id, source_id, ad_id, ad_name, campaign_id,
                                              campaign_name, date, impressions, clicks, engagements, spend) > 1
                                                  AS is_surplus
    FROM checked_ad_records SEMI JOIN answers USING (page_id)
    WHERE is_well_formed
)
SELECT project_name, account_id, source_id, date, count(*) AS records, count(*) FILTER (NOT is_surplus) AS kept_rows,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(29, 6)) AS spend,
       CAST(coalesce(sum(impressions) FILTER (is_surplus), 0) AS BIGINT) AS lost_impressions,
       CAST(coalesce(sum(spend) FILTER (is_surplus), 0) AS DECIMAL(29, 6)) AS lost_spend
FROM copies
GROUP BY ALL
