WITH tasks AS (
    SELECT project_id, task_id, min(created_date) AS started, any_value(closed) AS closed,
           bool_or(field_name = 'STATUS' AND value_after <> '5' AND created_date > closed) AS is_reopened
    FROM (SELECT *, min(if(field_name = 'STATUS' AND value_after = '5', created_date, NULL))
                    OVER (PARTITION BY project_id, task_id) AS closed
          FROM task_history_staging)
    GROUP BY ALL
)
SELECT project_id, CAST(date_trunc('month', started) AS DATE) AS month, count(*) AS tasks,
       count(closed) AS closed_tasks,
       count(*) FILTER (is_reopened) AS reopened_tasks,
       avg(date_sub('second', started, closed)) AS mean_seconds,
       median(date_sub('second', started, closed)) AS median_seconds
FROM tasks
GROUP BY ALL
