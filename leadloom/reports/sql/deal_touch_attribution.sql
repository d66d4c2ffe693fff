-- uses: latest_deals, latest_leads
WITH pairs AS (
    SELECT d.project_id, d.amount, coalesce(nullif(lower(trim(t.utm_source, ' ')), ''), 'none') AS source,
           row_number() OVER (deal ORDER BY t.date_create, t.id) AS touch_no, count(*) OVER deal AS all_touches
    FROM latest_deals d
    JOIN latest_leads l ON l.project_id = d.project_id AND l.id = d.lead_id
    JOIN latest_leads t ON t.project_id = l.project_id AND t.date_create <= d.date_create
                       AND coalesce('c' || nullif(t.contact_id, ''),
                                    'l' || t.id) = coalesce('c' || nullif(l.contact_id, ''), 'l' || l.id)
    WHERE d.is_won AND d.amount IS NOT NULL
    WINDOW deal AS (PARTITION BY d.project_id, d.id)
)
SELECT project_id, source, count(*) AS touches,
       CAST(sum(if(touch_no = 1, amount, 0)) AS DECIMAL(28, 2)) AS first_touch,
       CAST(sum(if(touch_no = all_touches, amount, 0)) AS DECIMAL(28, 2)) AS last_touch,
       sum(CAST(amount AS DOUBLE) / all_touches) AS equal_share
FROM pairs
GROUP BY ALL
