-- uses: opened_ad_pages
WITH elements AS (
    SELECT page_id, request_id, project_name, platform, account_id, source_id,
           CAST(unnest(range(CAST(json_array_length(content) AS BIGINT))) AS INTEGER) AS position,
           unnest(json_extract(content, '$[*]')) AS record
    FROM opened_ad_pages
    WHERE is_good
), texts AS (
    SELECT *, if(platform = 'social',
                 json_extract_string(record,
                                     ['$.ad_id', '$.ad_name', '$.campaign_id', '$.campaign_name', '$.date_start',
                                              '$.impressions', '$.clicks', '$.reach', '$.spend']),
                 json_extract_string(record, ['$.ad_group.id', '$.ad_group.name', '$.campaign.id', '$.campaign.name',
                                              '$.segments.date', '$.metrics.impressions', '$.metrics.clicks',
                                              '$.metrics.engagements', '$.metrics.cost_micros'])) AS cell
    FROM elements
)
SELECT * EXCLUDE (record, cell),
       try_cast(cell[1] AS BIGINT) AS ad_id, cell[2] AS ad_name,
       try_cast(cell[3] AS BIGINT) AS campaign_id, cell[4] AS campaign_name,
       try_cast(cell[5] AS DATE) AS date, try_cast(cell[6] AS BIGINT) AS impressions,
       if(platform = 'social', try_cast(cell[8] AS BIGINT), NULL) AS reach,
       try_cast(cell[7] AS BIGINT) AS clicks,
       if(platform = 'search', try_cast(cell[8] AS BIGINT), NULL) AS engagements,
       if(platform = 'social', try_cast(cell[9] AS DECIMAL(19, 6)),
          try_cast(try_cast(cell[9] AS DECIMAL(19, 0)) * 0.000001 AS DECIMAL(19, 6))) AS spend,
       json_type(record) IS NOT DISTINCT FROM 'OBJECT'
       AND (platform = 'social' OR json_type(record, ['$.ad_group', '$.campaign', '$.metrics', '$.segments'])
                                   IS NOT DISTINCT FROM ['OBJECT', 'OBJECT', 'OBJECT', 'OBJECT'])
       AND len([text FOR text IN [cell[1], cell[3], cell[6], cell[7], cell[8], if(platform = 'search', cell[9], NULL)]
                IF text <> '' AND (NOT regexp_full_match(text, '-?\d+') OR try_cast(text AS BIGINT) IS NULL)]) = 0
       AND nullif(cell[5], '') IS NOT DISTINCT FROM CAST(date AS VARCHAR)
       AND (coalesce(cell[9], '') = '' OR regexp_full_match(cell[9], '-?\d+(\.\d+)?') AND spend IS NOT NULL)
       AS is_well_formed
FROM texts
