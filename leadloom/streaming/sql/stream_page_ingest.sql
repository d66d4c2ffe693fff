-- uses: deal_records, lead_records, event_records, enabled_feeds
SELECT *
FROM (SELECT page_id, position, feed, project_id, CAST(id AS VARCHAR) AS id, date_modify AS change_time,
             stage_id AS stage
      FROM deal_records
      UNION ALL
      SELECT page_id, position, feed, project_id, CAST(id AS VARCHAR), date_modify, status_id FROM lead_records
      UNION ALL
      SELECT page_id, position, feed, project_id, id, created_time, stage_id FROM event_records
      WHERE feed = 'deals_stage_history')
SEMI JOIN enabled_feeds USING (project_id, feed)
