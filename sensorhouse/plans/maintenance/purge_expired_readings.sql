SELECT create_at::DATE AS day, count(*) FILTER (is_expired) AS n_archived, count(*) FILTER (NOT is_expired) AS n_kept,
       min(product_expire) FILTER (NOT is_expired) AS next_expire
FROM (SELECT *, (product_expire < TIMESTAMP '2023-04-01 00:00:00') IS TRUE AS is_expired FROM reading_log)
GROUP BY ALL
