-- Without the column log_id, whose values are free.
WITH kept AS (
    SELECT * FROM sensor_feed
    WHERE greatest(0, length(department_name), length(sensor_serial), length(product_name)) <= 255
), stored_sensors AS (
    SELECT sensor_serial, min(sensor_id) AS sensor_id, first(department_name ORDER BY sensor_id) AS department_name
    FROM sensor LEFT JOIN department USING (department_id)
    GROUP BY ALL
), first_departments AS (
    SELECT sensor_serial, first(department_name ORDER BY landed_at, department_name) AS department_name
    FROM kept WHERE department_name IS NOT NULL
    GROUP BY ALL
), facts AS (
    SELECT CASE WHEN s.sensor_id IS NULL THEN d.department_name ELSE s.department_name END AS department_name,
           k.sensor_serial, k.product_name, k.product_expire, s.sensor_id,
           (SELECT min(product_id) FROM product p WHERE p.product_name = k.product_name) AS product_id
    FROM kept k
    LEFT JOIN stored_sensors s ON s.sensor_serial = k.sensor_serial
    LEFT JOIN first_departments d ON d.sensor_serial = k.sensor_serial
)
SELECT TIMESTAMP '2023-02-05 00:00:00' AS create_at, department_name, sensor_serial, product_name, product_expire
FROM facts
WHERE EXISTS (SELECT 1 FROM facts ANTI JOIN datalog USING (product_id, sensor_id, product_expire))
