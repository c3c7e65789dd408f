WITH facts AS (
    SELECT * FROM datalog UNION ALL SELECT * FROM reading_log
)
SELECT 'product' AS table_name, product_id AS id, product_name AS name,
       EXISTS (SELECT 1 FROM sensor_feed f WHERE f.product_name = p.product_name) AS in_feed
FROM product p ANTI JOIN facts USING (product_id)
UNION ALL
SELECT 'sensor', sensor_id, sensor_serial,
       EXISTS (SELECT 1 FROM sensor_feed f WHERE f.sensor_serial = s.sensor_serial)
FROM sensor s ANTI JOIN facts USING (sensor_id)
UNION ALL
SELECT 'department', department_id, department_name,
       EXISTS (SELECT 1 FROM sensor_feed f WHERE f.department_name = d.department_name)
FROM department d ANTI JOIN (SELECT * FROM sensor SEMI JOIN facts USING (sensor_id)) USING (department_id)
