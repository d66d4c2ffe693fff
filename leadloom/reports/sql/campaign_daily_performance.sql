-- uses: ad_days
SELECT *, clicks / nullif(impressions, 0) AS ctr, CAST(spend AS DOUBLE) / nullif(clicks, 0) AS cpc,
       CAST(sum(spend) OVER (campaign RANGE INTERVAL 6 DAY PRECEDING) AS DECIMAL(29, 6)) AS spend_7d,
       CAST(sum(spend) OVER campaign AS DECIMAL(29, 6)) AS spend_to_date
FROM (SELECT project_name, platform, campaign_id, date, count(DISTINCT ad_id) AS ads,
             CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
             CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
             CAST(coalesce(sum(spend), 0) AS DECIMAL(29, 6)) AS spend
      FROM ad_days WHERE date IS NOT NULL GROUP BY ALL)
WINDOW campaign AS (PARTITION BY project_name, platform, campaign_id ORDER BY date)
