-- uses: registered_ad_accounts
SELECT project_name, platform, account_id, source_id, count(*) AS history_rows, max(date) AS last_day,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(29, 6)) AS spend
FROM ad_history ANTI JOIN registered_ad_accounts USING (project_name, platform, account_id, source_id)
GROUP BY ALL
