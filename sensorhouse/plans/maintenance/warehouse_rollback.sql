WITH facts AS (
    SELECT *, (create_at >= TIMESTAMP '2023-01-03 00:00:00') IS TRUE AS goes FROM datalog
), products AS (
    SELECT product_id, bool_and(f.goes) IS TRUE AS goes FROM product LEFT JOIN facts f USING (product_id) GROUP BY ALL
), sensors AS (
    SELECT sensor_id, department_id, bool_and(f.goes) IS TRUE AS goes
    FROM sensor LEFT JOIN facts f USING (sensor_id) GROUP BY ALL
), departments AS (
    SELECT department_id, bool_and(s.goes) IS TRUE AS goes
    FROM department LEFT JOIN sensors s USING (department_id) GROUP BY ALL
)
SELECT table_name, id, CASE WHEN goes THEN 'archive' ELSE 'warehouse' END AS place
FROM (
    SELECT 'datalog' AS table_name, log_id AS id, goes FROM facts
    UNION ALL SELECT 'product', product_id, goes FROM products
    UNION ALL SELECT 'sensor', sensor_id, goes FROM sensors
    UNION ALL SELECT 'department', department_id, goes FROM departments
)
