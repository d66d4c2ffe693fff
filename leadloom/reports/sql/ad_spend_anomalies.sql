-- uses: ad_days
SELECT * EXCLUDE (middle), CAST(middle AS DOUBLE) AS median_spend, CAST(spend AS DOUBLE) / median_spend AS ratio
FROM (SELECT *, CAST(count(*) OVER baseline AS INTEGER) AS baseline_days,
             quantile_cont(CAST(spend AS DECIMAL(30, 7)), 0.5) OVER baseline AS middle
      FROM (SELECT project_name, platform, ad_id, date, CAST(sum(spend) AS DECIMAL(29, 6)) AS spend
            FROM ad_days WHERE ad_id IS NOT NULL AND date IS NOT NULL AND spend IS NOT NULL GROUP BY ALL)
      WINDOW baseline AS (PARTITION BY project_name, platform, ad_id ORDER BY date
                          RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
WHERE baseline_days >= 7 AND middle > 0 AND spend > 3 * middle
