-- uses: refreshed_ad_history
WITH with_first AS (
    SELECT *, first(place) OVER ad AS first_place,
           account_id = first(account_id) OVER ad AND source_id IS NOT DISTINCT FROM first(source_id) OVER ad
               AS is_keyed
    FROM refreshed_ad_history
    WINDOW ad AS (PARTITION BY project_name, platform, ad_id ORDER BY place)
), facts AS (
    SELECT *, if(is_keyed, dense_rank() OVER (PARTITION BY project_name, platform ORDER BY first_place) - 1, NULL)
               AS cons_ad_id
    FROM with_first
)
SELECT project_name, platform, count(DISTINCT first_place) AS dim_rows, count(*) AS fact_rows,
       count(*) - count(cons_ad_id) AS unkeyed_rows, CAST(coalesce(sum(cons_ad_id), 0) AS BIGINT) AS key_sum,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, CAST(coalesce(sum(spend), 0) AS DECIMAL(29, 6)) AS spend,
       max(date) AS newest_date
FROM facts
GROUP BY ALL
