WITH products AS (
    SELECT product_id,
           translate(trim(product_name, ' ' || chr(9)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clean_name,
           CASE WHEN clean_name IS NULL THEN product_id
                ELSE min(product_id) OVER (PARTITION BY clean_name) END AS survivor_id,
           (SELECT count(*) FROM reading_log r WHERE r.product_id = p.product_id) AS facts_before
    FROM product p
)
SELECT product_id, survivor_id, clean_name, facts_before,
       CASE WHEN product_id = survivor_id THEN sum(facts_before) OVER (PARTITION BY survivor_id)
            ELSE 0 END::BIGINT AS facts_after
FROM products
