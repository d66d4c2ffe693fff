-- uses: ad_dimension, checked_ad_records, registered_ad_accounts
WITH candidates AS (
    SELECT *, false AS is_new, [0, cons_ad_id, 0] AS place FROM ad_dimension
    UNION ALL BY NAME
    SELECT *, true AS is_new, [1, page_id, position] AS place
    FROM checked_ad_records SEMI JOIN registered_ad_accounts USING (project_name, platform, account_id, source_id)
    WHERE is_well_formed
)
SELECT project_name, platform, row_number() OVER (PARTITION BY project_name, platform ORDER BY place) - 1 AS cons_ad_id,
       ad_id, ad_name, campaign_name, account_id, source_id, is_new
FROM (SELECT * FROM candidates
      QUALIFY row_number() OVER (PARTITION BY project_name, platform, ad_id ORDER BY place) = 1)
