WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens, len(tokens) AS n,
           [CAST('0x' || substring(sha256('42:' || doc_id), place, 8) AS BIGINT) FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS one, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS other,
           coalesce(array_to_string(tokens[1 : one], ''), '') AS prefix,
           coalesce(array_to_string(tokens[one + 1 : other], ''), '') AS middle,
           coalesce(array_to_string(tokens[other + 1 : n], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
