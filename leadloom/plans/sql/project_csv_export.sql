-- uses: leads_rebuild, registered_projects
SELECT folder, l.*
FROM (SELECT CASE WHEN CAST(COLUMNS(*) AS VARCHAR) <> '' THEN COLUMNS(*) END FROM leads_rebuild) l
JOIN registered_projects USING (project_id)
