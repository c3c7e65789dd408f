WITH days AS (
    SELECT product_id, product_expire::DATE AS expire_day, count(*) AS n
    FROM reading_log
    WHERE product_id IS NOT NULL AND product_expire IS NOT NULL
    GROUP BY ALL
)
SELECT d.product_id, d.expire_day, product_name, d.n AS n_expiring,
       (sum(o.n) FILTER (o.expire_day <= d.expire_day + 6))::BIGINT AS n_within_week,
       (sum(o.n) - d.n)::BIGINT AS n_remaining
FROM days d
JOIN days o ON o.product_id = d.product_id AND o.expire_day >= d.expire_day
LEFT JOIN product p ON p.product_id = d.product_id
GROUP BY d.product_id, d.expire_day, product_name, d.n
