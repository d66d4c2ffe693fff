-- uses: latest_leads, lead_records, enabled_feeds
SELECT * EXCLUDE (position)
FROM (SELECT * EXCLUDE (ingest_seq, insert_date) FROM latest_leads
      UNION ALL BY NAME
      SELECT * EXCLUDE (feed) FROM lead_records SEMI JOIN enabled_feeds USING (project_id, feed)
      WHERE id IS NOT NULL AND date_modify IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY project_id, id
                           ORDER BY date_modify DESC NULLS LAST, page_id DESC NULLS LAST, position DESC) = 1
