-- uses: marketing_fact
SELECT cons_ad_id, date, impressions, clicks, spend, project_name, source_id
FROM marketing_fact WHERE platform = 'search'
