SELECT project_name, platform,
       row_number() OVER (PARTITION BY project_name, platform ORDER BY ingest_seq) - 1 AS cons_ad_id,
       ad_id, ad_name, campaign_name, account_id, source_id
FROM (SELECT * FROM ad_history
      QUALIFY row_number() OVER (PARTITION BY project_name, platform, ad_id ORDER BY ingest_seq) = 1)
