-- uses: checked_ad_records
SELECT page_id, -1 AS position, platform, project_name,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'http_status'
            WHEN json_valid(body) THEN 'no_records' ELSE 'invalid_json' END AS reason
FROM opened_ad_pages
WHERE NOT is_good
UNION ALL
SELECT page_id, position, r.platform, r.project_name,
       if(json_type(content, '$[' || position || ']') = 'OBJECT', 'bad_value', 'not_object')
FROM checked_ad_records r JOIN opened_ad_pages USING (page_id)
WHERE NOT is_well_formed
