-- uses: checked_ad_records
SELECT page_id, position, project_name, account_id, source_id, ad_id, ad_name, campaign_id, campaign_name,
       date, impressions, clicks, engagements, spend
FROM checked_ad_records
WHERE platform = 'search' AND is_well_formed
