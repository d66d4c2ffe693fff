-- uses: deal_versions
SELECT project_id, month_end, stage_id, count(*) AS deals,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM (SELECT * FROM (SELECT *, last_day(make_date(2023, unnest(range(1, 7)), 1)) AS month_end FROM deal_versions)
      WHERE CAST(date_modify AS DATE) <= month_end
      QUALIFY row_number() OVER (PARTITION BY project_id, id, month_end
                                 ORDER BY date_modify DESC, insert_date DESC, ingest_seq DESC) = 1)
GROUP BY ALL
