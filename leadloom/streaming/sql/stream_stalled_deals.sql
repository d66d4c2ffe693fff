-- uses: moves
SELECT project_id, owner_id, stage_id, created_time AS since, date_sub('second', created_time, clock) AS idle_seconds
FROM (SELECT *, max(created_time) OVER (PARTITION BY project_id) AS clock FROM moves)
WHERE next_time IS NULL AND stage_semantic_id NOT IN ('S', 'F') AND created_time < clock - INTERVAL 14 DAY
