WITH sensors AS (
    SELECT 'sensor' AS table_name, * FROM sensor
    UNION ALL SELECT 'sensor_staged', * FROM sensor_staged
), facts AS (
    SELECT 'datalog' AS table_name, * FROM datalog
    UNION ALL SELECT 'reading_log', * FROM reading_log
    UNION ALL SELECT 'reading_staged', * FROM reading_staged
), orphans AS (
    SELECT table_name, 'department_id' AS column_name, department_id AS missing_id
    FROM sensors ANTI JOIN department USING (department_id)
    UNION ALL
    SELECT table_name, 'product_id', product_id FROM facts ANTI JOIN product USING (product_id)
    UNION ALL
    SELECT table_name, 'sensor_id', sensor_id FROM facts ANTI JOIN sensor USING (sensor_id)
)
SELECT *, count(*) AS n_rows FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
