WITH texts AS (
    SELECT true AS is_document, row_number() OVER () AS place, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT false, NULL, NULL, item_id, text FROM benchmark
), terms AS (
    SELECT * EXCLUDE (text), unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counted AS MATERIALIZED (
    SELECT place, doc_id, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY place) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE is_document GROUP BY place, doc_id, term
), corpus AS (
    SELECT count(DISTINCT place) AS n_documents, sum(tf) AS n_terms FROM counted
), scored AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (100 - 90 + 90 * n * n_documents // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE NOT is_document) JOIN counted USING (term), corpus
    GROUP BY item_id, place, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS FIRST))::INTEGER AS rank,
       doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
