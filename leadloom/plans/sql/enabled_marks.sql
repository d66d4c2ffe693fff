-- uses: crm_high_water_marks, enabled_feeds
SELECT project_id, feed, coalesce(mark, load_start) AS mark, TIMESTAMP '2023-06-30 15:00:00' AS cutoff
FROM enabled_feeds LEFT JOIN crm_high_water_marks USING (project_id, feed)
