-- uses: ad_dimension
SELECT d.cons_ad_id, h.*
FROM ad_history h
LEFT JOIN ad_dimension d
       ON d.project_name = h.project_name AND d.platform = h.platform AND d.account_id = h.account_id
      AND d.ad_id IS NOT DISTINCT FROM h.ad_id AND d.source_id IS NOT DISTINCT FROM h.source_id
