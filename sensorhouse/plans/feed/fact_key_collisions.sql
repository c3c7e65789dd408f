SELECT sensor_serial, product_name, product_expire,
       count(DISTINCT create_at) AS n_times, count(*) AS n_rows, min(create_at) AS first_at, max(create_at) AS last_at
FROM sensor_feed
WHERE sensor_serial IS NOT NULL AND product_name IS NOT NULL AND product_expire IS NOT NULL AND create_at IS NOT NULL
GROUP BY ALL
HAVING n_times > 1
