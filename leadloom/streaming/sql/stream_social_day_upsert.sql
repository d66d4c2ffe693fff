-- uses: checked_ad_records, registered_ad_accounts
SELECT project_name, account_id, source_id, ad_id, date, ad_name, impressions, reach, clicks, spend, page_id
FROM (SELECT * FROM ad_history
      UNION ALL BY NAME
      SELECT * FROM checked_ad_records SEMI JOIN registered_ad_accounts USING (project_name, platform, account_id,
                                                                              source_id)
      WHERE is_well_formed)
WHERE platform = 'social' AND source_id IS NOT NULL AND ad_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_name, account_id, source_id, ad_id, date
                           ORDER BY page_id DESC NULLS LAST, position DESC, ingest_seq DESC) = 1
