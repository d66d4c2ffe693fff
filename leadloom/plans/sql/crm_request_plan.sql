-- uses: enabled_marks, crm_worklist
SELECT project_id, feed, CAST(n AS INTEGER) AS slice_no,
       strftime(mark + n * INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') AS lower_bound,
       strftime(least(mark + (n + 1) * INTERVAL 1 DAY, cutoff), '%Y-%m-%d %H:%M:%S') AS upper_bound,
       delta_field,
       CASE feed WHEN 'fact_deals' THEN 'crm.deal.list' WHEN 'fact_leads' THEN 'crm.lead.list'
                 ELSE 'crm.stagehistory.list' END AS endpoint,
       entity_type_id
FROM (SELECT *, unnest(generate_series(0, greatest(date_diff('day', mark, cutoff), 0))) AS n FROM enabled_marks)
JOIN crm_worklist USING (project_id, feed)
WHERE load_mode = 'delta' AND (n = 0 OR mark + n * INTERVAL 1 DAY < cutoff)
