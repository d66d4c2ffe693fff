-- uses: ad_dimension
SELECT cons_ad_id, ad_id, ad_name, campaign_name, project_name, source_id, platform FROM ad_dimension
