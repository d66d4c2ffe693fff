-- uses: latest_deals, latest_leads, dictionary_entries
SELECT d.project_id, d.id, d.stage_id,
       (SELECT min(fields['name']) FROM dictionary_entries e
        WHERE feed = 'dim_status' AND e.project_id = d.project_id AND fields['status_id'] = d.stage_id
          AND starts_with(fields['entity_id'], 'DEAL_STAGE')) AS stage_name,
       (SELECT min(fields['name']) FROM dictionary_entries e
        WHERE feed = 'dim_deals_categories' AND e.project_id = d.project_id AND fields['id'] = d.category_id)
            AS category_name,
       d.amount, d.lead_id, l.status_id AS lead_status, l.utm_campaign AS lead_campaign, l.assigned_by_id AS manager_id
FROM latest_deals d LEFT JOIN latest_leads l ON l.project_id = d.project_id AND l.id = d.lead_id
