-- uses: moves, deal_versions
SELECT m.project_id, owner_id, move_no, created_time, m.stage_id, date_modify AS version_time, amount
FROM moves m
LEFT JOIN deal_versions v ON v.project_id = m.project_id AND CAST(v.id AS VARCHAR) = owner_id
    AND date_modify <= created_time
QUALIFY row_number() OVER (PARTITION BY m.project_id, owner_id, move_no
                           ORDER BY date_modify DESC, insert_date DESC, ingest_seq DESC) = 1
