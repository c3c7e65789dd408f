WITH facts AS (
    SELECT (SELECT min(sensor_id) FROM sensor s WHERE s.sensor_serial = f.sensor_serial) AS sensor_id,
           (SELECT min(product_id) FROM product p WHERE p.product_name = f.product_name) AS product_id,
           product_expire, create_at
    FROM sensor_feed f
)
SELECT * FROM facts ANTI JOIN datalog USING (product_id, sensor_id, product_expire)
