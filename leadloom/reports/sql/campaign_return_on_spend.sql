-- uses: ad_days, lead_outcomes, registered_projects
WITH owners AS (
    SELECT project_name, platform AS source, lower(trim(campaign_name, ' ')) AS tag, min(campaign_id) AS campaign_id
    FROM ad_days GROUP BY ALL
), credited AS (
    SELECT project_name, source AS platform, campaign_id, count(*) AS leads, sum(won_deals) AS won_deals,
           sum(revenue) AS revenue
    FROM lead_outcomes JOIN registered_projects USING (project_id) JOIN owners USING (project_name, source, tag)
    GROUP BY ALL
)
SELECT project_name, platform, campaign_id, spend, coalesce(leads, 0) AS leads,
       CAST(coalesce(won_deals, 0) AS BIGINT) AS won_deals, CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(coalesce(revenue, 0) AS DOUBLE) / CAST(nullif(spend, 0) AS DOUBLE) AS return_on_spend
FROM (SELECT project_name, platform, campaign_id, CAST(coalesce(sum(spend), 0) AS DECIMAL(29, 6)) AS spend
      FROM ad_days WHERE campaign_id IS NOT NULL GROUP BY ALL)
LEFT JOIN credited USING (project_name, platform, campaign_id)
