-- uses: ad_days
WITH dated AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
           first(ad_name) OVER (PARTITION BY project_name, platform, ad_id ORDER BY ingest_seq) AS first_name
    FROM ad_days
    WHERE ad_id IS NOT NULL AND date IS NOT NULL
)
SELECT project_name, platform, month, CAST(row_number() OVER (board ORDER BY spend DESC, ad_id) AS INTEGER) AS place,
       ad_id, first_name AS ad_name, spend, clicks,
       CAST(spend AS DOUBLE) / CAST(nullif(sum(spend) OVER board, 0) AS DOUBLE) AS spend_share
FROM (SELECT project_name, platform, month, ad_id, first_name, CAST(coalesce(sum(spend), 0) AS DECIMAL(29, 6)) AS spend,
             CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
      FROM dated GROUP BY ALL)
WINDOW board AS (PARTITION BY project_name, platform, month)
QUALIFY place <= 10
