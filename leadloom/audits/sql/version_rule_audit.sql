-- uses: deals_rebuild, leads_rebuild
WITH staged AS (
    SELECT 'deal' AS entity, id, project_id, date_modify, insert_date FROM deals_staging
    UNION ALL SELECT 'lead', id, project_id, date_modify, insert_date FROM leads_staging
), survivors AS (
    SELECT 'deal' AS entity, id, project_id, count(*) AS kept FROM deals_rebuild GROUP BY ALL
    UNION ALL SELECT 'lead', id, project_id, count(*) FROM leads_rebuild GROUP BY ALL
)
SELECT entity, id, max(changed) AS newest_change, max(loaded) AS newest_load, count(*) AS projects,
       CAST(coalesce(sum(kept), 0) AS BIGINT) AS surviving_rows,
       CASE WHEN count(kept) = 0 THEN 'lost' WHEN count(kept) < count(*) THEN 'displaced'
            WHEN max(kept) > 1 THEN 'doubled' ELSE 'ok' END AS verdict
FROM (SELECT entity, id, project_id, max(date_modify) AS changed, max(insert_date) AS loaded
      FROM staged WHERE id IS NOT NULL GROUP BY ALL)
LEFT JOIN survivors USING (entity, id, project_id)
GROUP BY entity, id
