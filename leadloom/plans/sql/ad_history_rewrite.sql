-- uses: ad_days
SELECT project_name, platform, row_number() OVER (PARTITION BY project_name, platform ORDER BY ingest_seq) AS row_no,
       account_id, source_id, ad_id, nullif(ad_name, '') AS ad_name, campaign_id,
       nullif(campaign_name, '') AS campaign_name,
       date, impressions, reach, clicks, engagements, spend
FROM ad_days
