WITH changes AS (
    SELECT *, (stage_id, opportunity, lead_id, category_id, utm_source) AS state
    FROM deals_staging
    WHERE id IS NOT NULL AND date_modify IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, id, date_modify ORDER BY insert_date DESC, ingest_seq DESC) = 1
)
SELECT project_id, id, CAST(row_number() OVER deal AS INTEGER) AS version_no,
       stage_id, opportunity, lead_id, category_id, utm_source,
       date_modify AS valid_from, lead(date_modify) OVER deal AS valid_to
FROM (SELECT * FROM changes
      QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY project_id, id ORDER BY date_modify))
WINDOW deal AS (PARTITION BY project_id, id ORDER BY date_modify)
