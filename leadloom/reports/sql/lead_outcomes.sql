-- uses: latest_leads, latest_deals
SELECT l.project_id, l.id, l.date_create, l.assigned_by_id,
       nullif(lower(trim(l.utm_source, ' ')), '') AS source, nullif(lower(trim(l.utm_campaign, ' ')), '') AS tag,
       count(d.id) AS deals, count(*) FILTER (is_won) AS won_deals, coalesce(sum(amount) FILTER (is_won), 0) AS revenue,
       bool_or(d.date_create BETWEEN l.date_create AND l.date_create + INTERVAL 168 HOUR) AS is_quick
FROM latest_leads l LEFT JOIN latest_deals d ON d.project_id = l.project_id AND d.lead_id = l.id
GROUP BY ALL
