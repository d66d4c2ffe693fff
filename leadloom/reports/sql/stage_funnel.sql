-- uses: moves
WITH deals AS (
    SELECT project_id, owner_id, CAST(date_trunc('month', min(created_time)) AS DATE) AS cohort,
           arg_max(stage_semantic_id, move_no) = 'S' AS is_won
    FROM moves
    GROUP BY ALL
)
SELECT project_id, cohort, stage_id, count(*) AS deals_reached, count(*) FILTER (is_won) AS deals_won, cohort_deals,
       count(*) / cohort_deals AS reach_rate
FROM (SELECT *, count(*) OVER (PARTITION BY project_id, cohort) AS cohort_deals FROM deals)
JOIN (SELECT DISTINCT project_id, owner_id, stage_id FROM moves) USING (project_id, owner_id)
GROUP BY project_id, cohort, stage_id, cohort_deals
