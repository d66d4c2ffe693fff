SELECT *, count(*) OVER copy AS copies
FROM deals_staging
WINDOW copy AS (PARTITION BY id, stage_id, opportunity, lead_id, date_create, date_modify, category_id, utm_source,
                project_id)
QUALIFY row_number() OVER (copy ORDER BY insert_date DESC, ingest_seq DESC) = 1
