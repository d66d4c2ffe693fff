-- uses: marketing_fact
SELECT f.project_name, f.platform, f.ad_id, f.account_id, f.source_id, count(*) AS fact_rows,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(29, 6)) AS spend,
       d.account_id AS keyed_account_id, d.source_id AS keyed_source_id
FROM marketing_fact f
JOIN ad_dimension d ON d.project_name = f.project_name AND d.platform = f.platform
                   AND d.ad_id IS NOT DISTINCT FROM f.ad_id
WHERE f.cons_ad_id IS NULL
GROUP BY ALL
