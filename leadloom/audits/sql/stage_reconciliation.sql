-- uses: latest_deals, moves
SELECT coalesce(d.project_id, m.project_id) AS project_id, coalesce(CAST(d.id AS VARCHAR), m.owner_id) AS deal_id,
       d.stage_id AS current_stage, m.stage_id AS history_stage,
       CASE WHEN d.id IS NULL THEN 'no_deal' WHEN m.owner_id IS NULL THEN 'no_history'
            WHEN d.stage_id = m.stage_id THEN 'match'
            WHEN d.date_modify IS NULL OR d.date_modify < m.created_time THEN 'deal_behind'
            ELSE 'history_behind' END AS verdict
FROM latest_deals d
FULL JOIN (SELECT * FROM moves WHERE next_time IS NULL) m
       ON m.project_id = d.project_id AND m.owner_id = CAST(d.id AS VARCHAR)
