-- uses: deal_versions
SELECT * FROM deal_versions
QUALIFY row_number() OVER (PARTITION BY project_id, id
                           ORDER BY date_modify DESC NULLS LAST, insert_date DESC, ingest_seq DESC) = 1
