-- uses: lead_outcomes
SELECT project_id, CAST(date_trunc('week', date_create) AS DATE) AS week, source, assigned_by_id AS manager_id,
       count(*) AS leads, count(*) FILTER (deals > 0) AS with_deal, count(*) FILTER (is_quick) AS with_deal_in_7_days,
       CAST(sum(won_deals) AS BIGINT) AS won_deals, CAST(sum(revenue) AS DECIMAL(28, 2)) AS won_amount
FROM lead_outcomes
WHERE date_create IS NOT NULL
GROUP BY ALL
