SELECT *,
       try_cast(regexp_extract(opportunity, '^-?\d{1,16}(\.\d\d?)?$') AS DECIMAL(18, 2)) AS amount,
       coalesce(stage_id = 'WON' OR stage_id LIKE '%:WON', false) AS is_won
FROM deals_staging
WHERE id IS NOT NULL
