SELECT i.sensor_serial, i.create_at, i.product_name, count(f.create_at) AS n_exposed,
       count(DISTINCT f.product_name) AS n_products, min(f.create_at) AS first_exposed_at
FROM (
    SELECT DISTINCT sensor_serial, create_at, product_name
    FROM sensor_feed
    WHERE sensor_serial IS NOT NULL AND product_name IS NOT NULL AND product_expire <= create_at
) i
LEFT JOIN sensor_feed f
       ON f.sensor_serial = i.sensor_serial AND f.product_name <> i.product_name
      AND f.create_at > i.create_at AND f.create_at <= i.create_at + INTERVAL 30 MINUTE
GROUP BY ALL
