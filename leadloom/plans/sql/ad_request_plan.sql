-- uses: registered_ad_accounts
WITH marks AS (
    SELECT project_name, platform, account_id, source_id,
           coalesce(max(date), DATE '2022-01-01') AS mark, max(date) IS NULL AS is_backfill
    FROM registered_ad_accounts LEFT JOIN ad_history USING (project_name, platform, account_id, source_id)
    GROUP BY ALL
)
SELECT project_name, platform, account_id, source_id, days // 7 AS slice_no, mark + days AS slice_start,
       if(platform = 'social', mark + days + 7, DATE '2023-06-30') AS slice_end, mark, is_backfill
FROM (SELECT *, CAST(unnest(if(platform = 'social', generate_series(0, DATE '2023-06-30' - mark, 7), [0])) AS INTEGER)
                 AS days
      FROM marks)
