SELECT feed, window_start, count(*) AS attempts, count(*) FILTER (has_failed) AS http_failures,
       count(*) FILTER (status IN (429, 503)) AS throttled,
       count(DISTINCT project_id) FILTER (has_failed) AS failing_projects, http_failures / attempts AS failure_rate
FROM (SELECT feed, project_id, status, status IS DISTINCT FROM 200 AS has_failed,
             time_bucket(INTERVAL 15 MINUTE, fetched_at) - unnest(range(4)) * INTERVAL 15 MINUTE AS window_start
      FROM crm_pages)
GROUP BY feed, window_start
