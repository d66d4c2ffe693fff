-- uses: ad_days, lead_outcomes, registered_projects
SELECT project_name, platform, day, CAST(coalesce(spend, 0) AS DECIMAL(29, 6)) AS spend,
       CAST(coalesce(clicks, 0) AS BIGINT) AS clicks, coalesce(leads, 0) AS leads,
       CAST(coalesce(deals, 0) AS BIGINT) AS deals,
       CAST(coalesce(won_deals, 0) AS BIGINT) AS won_deals, CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(coalesce(spend, 0) AS DOUBLE) / leads AS cost_per_lead
FROM (SELECT project_name, platform, date AS day, sum(spend) AS spend, sum(clicks) AS clicks
      FROM ad_days SEMI JOIN registered_projects USING (project_name)
      GROUP BY ALL)
FULL JOIN (SELECT project_name, source AS platform, CAST(date_create AS DATE) AS day, count(*) AS leads,
                  sum(deals) AS deals, sum(won_deals) AS won_deals, sum(revenue) AS revenue
           FROM lead_outcomes JOIN registered_projects USING (project_id)
           GROUP BY ALL) USING (project_name, platform, day)
WHERE platform IN ('social', 'search') AND day IS NOT NULL
