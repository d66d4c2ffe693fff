-- uses: moves
SELECT project_id, day, stage_id, count(*) AS open_deals,
       count(*) FILTER (CAST(created_time AS DATE) = day) AS entered_today
FROM (SELECT *, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-06-30', INTERVAL 1 DAY)) AS DATE) AS day
      FROM moves)
WHERE stage_semantic_id NOT IN ('S', 'F')
  AND CAST(created_time AS DATE) <= day AND (next_time IS NULL OR CAST(next_time AS DATE) > day)
GROUP BY ALL
