SELECT DISTINCT d.project_id, d.id AS deal_id, d.lead_id, l.date_create AS lead_created, d.date_create AS deal_created,
       date_sub('second', l.date_create, d.date_create) AS wait_seconds
FROM deals_staging d JOIN leads_staging l ON l.project_id = d.project_id AND l.id = d.lead_id
WHERE d.id IS NOT NULL AND d.date_create BETWEEN l.date_create AND l.date_create + INTERVAL 30 DAY
