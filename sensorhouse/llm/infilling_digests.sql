WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, sha256('42:' || coalesce(doc_id::VARCHAR, '')) AS digest FROM documents
), drawn AS (
    SELECT doc_id, body,
           regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
           len(units) AS n,
           [('0x' || substr(digest, 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM texts
), cut AS (
    SELECT doc_id, body, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           coalesce(array_to_string(units[1:a], ''), '') AS head,
           coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
           coalesce(array_to_string(units[b + 1:n], ''), '') AS tail,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN body
                        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        ELSE '<S>' || tail || '<P>' || head || '<M>' || middle END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
