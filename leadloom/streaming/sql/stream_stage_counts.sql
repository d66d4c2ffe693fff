-- uses: stage_history_rebuild
SELECT project_id, category_id, CAST(created_time AS DATE) AS day, count(*) AS events,
       count(*) FILTER (type_id = '1') AS created, count(*) FILTER (stage_semantic_id = 'S') AS won,
       count(*) FILTER (stage_semantic_id = 'F') AS lost
FROM stage_history_rebuild
WHERE created_time IS NOT NULL
GROUP BY ALL
