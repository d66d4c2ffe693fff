-- uses: moves
SELECT project_id, stage_id AS from_stage, next_stage AS to_stage, count(*) AS transitions,
       count(DISTINCT owner_id) AS deals, avg(seconds) AS mean_seconds, median(seconds) AS median_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY project_id, stage_id) AS share
FROM moves
WHERE next_stage IS NOT NULL
GROUP BY project_id, stage_id, next_stage
