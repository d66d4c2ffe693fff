SELECT project_name, platform, account_id, source_id, date + 1 AS gap_start, lead(date) OVER account - 1 AS gap_end,
       CAST(gap_end - date AS INTEGER) AS missing_days, spend AS spend_before, lead(spend) OVER account AS spend_after
FROM (SELECT project_name, platform, account_id, source_id, date,
             CAST(coalesce(sum(spend), 0) AS DECIMAL(29, 6)) AS spend
      FROM ad_history WHERE date IS NOT NULL GROUP BY ALL)
WINDOW account AS (PARTITION BY project_name, platform, account_id, source_id ORDER BY date)
QUALIFY missing_days > 0
