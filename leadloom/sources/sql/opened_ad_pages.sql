SELECT *, coalesce(status = 200 AND json_type(content) = 'ARRAY', false) AS is_good
FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, if(platform = 'social', '$.data', '$.results'))
                 AS content
      FROM ad_pages
      WHERE platform IN ('social', 'search'))
