-- uses: crm_elements
SELECT * EXCLUDE (member),
       coalesce(json_type(member), 'NULL') AS json_type,
       if(json_type(member) = 'VARCHAR' AND regexp_matches(lower(key), 'date|time|deadline'),
          left(member ->> '$', 19), member ->> '$') AS text
FROM (SELECT * EXCLUDE (record),
             unnest(json_keys(record)) AS key,
             unnest(range(len(json_keys(record)))) AS key_no,
             unnest(json_extract(record, '$.*')) AS member
      FROM crm_elements
      WHERE json_type(record) = 'OBJECT')
