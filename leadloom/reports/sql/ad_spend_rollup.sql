-- uses: ad_days
SELECT CAST(4 - bit_count(grouping(project_name, platform, account_id, month)) AS INTEGER) AS depth,
       project_name, platform, account_id, month, count(DISTINCT platform || ' ' || ad_id) AS ads,
       CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(29, 6)) AS spend
FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM ad_days)
GROUP BY ROLLUP (project_name, platform, account_id, month)
