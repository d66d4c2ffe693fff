-- uses: latest_leads
WITH RECURSIVE links AS (
    SELECT project_id, id, min(id) OVER (PARTITION BY project_id, contact_id) AS other FROM latest_leads
    WHERE contact_id <> ''
    UNION
    SELECT project_id, id, min(id) OVER (PARTITION BY project_id, company_id) FROM latest_leads WHERE company_id <> ''
), reached AS (
    SELECT project_id, id, id AS origin FROM latest_leads
    UNION
    SELECT project_id, other, origin
    FROM reached JOIN (SELECT * FROM links UNION SELECT project_id, other, id FROM links) USING (project_id, id)
    WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY project_id, cluster_id) AS cluster_size
FROM (SELECT project_id, id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
