WITH days AS (
    SELECT project_name, platform, ad_id, date, ad_name, campaign_name
    FROM ad_history
    WHERE ad_id IS NOT NULL AND date IS NOT NULL AND ad_name IS NOT NULL AND campaign_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_name, platform, ad_id, date ORDER BY ingest_seq DESC) = 1
), flagged AS (
    SELECT *, (ad_name, campaign_name) IS DISTINCT FROM
              lag((ad_name, campaign_name)) OVER (PARTITION BY project_name, platform, ad_id ORDER BY date) AS is_start
    FROM days
), periods AS (
    SELECT project_name, platform, ad_id, version_no, ad_name, campaign_name, min(date) AS valid_from,
           count(*) AS days_seen
    FROM (SELECT *, CAST(count_if(is_start) OVER (PARTITION BY project_name, platform, ad_id ORDER BY date) AS INTEGER)
                     AS version_no
          FROM flagged)
    GROUP BY ALL
)
SELECT * EXCLUDE (days_seen),
       lead(valid_from) OVER (PARTITION BY project_name, platform, ad_id ORDER BY version_no) AS valid_to, days_seen
FROM periods
