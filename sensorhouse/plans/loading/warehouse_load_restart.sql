SELECT sensor_serial, create_at::DATE AS day, count(*) AS n_facts, count(*) AS n_log_ids,
       count(DISTINCT product_name) AS n_products
FROM sensor_feed
WHERE greatest(0, length(department_name), length(sensor_serial), length(product_name)) <= 255
GROUP BY ALL
