-- uses: chain_pages
WITH requests AS (
    SELECT project_id, feed, min(slice_start) AS starts, max(slice_end) AS ends, count(outcome) > 0 AS is_complete
    FROM crm_pages
    LEFT JOIN (SELECT project_id, feed, request_id, outcome FROM chain_pages WHERE outcome = 'end')
         USING (project_id, feed, request_id)
    GROUP BY project_id, feed, request_id
    HAVING starts < ends
), stretches AS (
    SELECT *, lead(since) OVER (PARTITION BY project_id, feed ORDER BY since) AS until
    FROM (SELECT DISTINCT project_id, feed, unnest([starts, ends]) AS since FROM requests)
), missing AS (
    SELECT project_id, feed, since, until
    FROM stretches JOIN requests USING (project_id, feed)
    WHERE starts <= since AND until <= ends
    GROUP BY ALL
    HAVING NOT bool_or(is_complete)
), flagged AS (
    SELECT *, since IS DISTINCT FROM lag(until) OVER (PARTITION BY project_id, feed ORDER BY since) AS is_start
    FROM missing
)
SELECT project_id, feed, min(since) AS gap_start, max(until) AS gap_end,
       date_sub('second', min(since), max(until)) AS missing_seconds
FROM (SELECT *, count_if(is_start) OVER (PARTITION BY project_id, feed ORDER BY since) AS gap_no FROM flagged)
GROUP BY project_id, feed, gap_no
