-- uses: deal_records, lead_records, enabled_feeds
WITH staged AS (
    SELECT 'fact_deals' AS feed, project_id, id, date_modify FROM deals_staging
    UNION ALL SELECT 'fact_leads', project_id, id, date_modify FROM leads_staging
)
SELECT feed, project_id, id, date_modify, mark, max(page_id) AS page_id
FROM (SELECT * FROM deal_records UNION ALL BY NAME SELECT * FROM lead_records)
SEMI JOIN enabled_feeds USING (project_id, feed)
ANTI JOIN staged USING (feed, project_id, id, date_modify)
JOIN (SELECT feed, project_id, max(date_modify) AS mark FROM staged GROUP BY ALL) USING (feed, project_id)
WHERE id IS NOT NULL AND date_modify < mark
GROUP BY ALL
