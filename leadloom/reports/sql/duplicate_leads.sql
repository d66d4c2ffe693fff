-- uses: latest_leads
-- DuckDB's levenshtein counts bytes, so one edit is spelled out here by code points.
WITH people AS (
    SELECT project_id, id, lower(trim(name, ' ')) AS given, left(birthdate, 10) AS born,
           lower(trim(last_name, ' ')) AS family
    FROM latest_leads
    WHERE given <> '' AND born <> '' AND family <> ''
)
SELECT a.project_id, a.id, min(b.id) AS duplicate_of, arg_min(CAST(a.family <> b.family AS INTEGER), b.id) AS edits,
       count(*) AS earlier_matches
FROM people a JOIN people b ON b.project_id = a.project_id AND b.given = a.given AND b.born = a.born AND b.id < a.id
WHERE len([i FOR i IN generate_series(1, greatest(length(a.family), length(b.family)))
           IF left(a.family, i - 1) = left(b.family, i - 1)
              AND (substr(a.family, i + 1) IN (substr(b.family, i + 1), substr(b.family, i))
                   OR substr(a.family, i) = substr(b.family, i + 1))]) > 0
GROUP BY ALL
