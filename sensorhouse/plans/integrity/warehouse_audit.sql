WITH dimensions AS (
    SELECT 'department' AS table_name, department_id AS id, department_name AS name FROM department
    UNION ALL SELECT 'product', product_id, product_name FROM product
    UNION ALL SELECT 'sensor', sensor_id, sensor_serial FROM sensor
), facts AS (
    SELECT 'datalog' AS table_name, * FROM datalog
    UNION ALL SELECT 'reading_log', * FROM reading_log
), broken AS (
    SELECT table_name, 'primary key' AS rule, count(*) AS n
    FROM (SELECT table_name, id FROM dimensions UNION ALL SELECT table_name, log_id FROM facts)
    GROUP BY table_name, id HAVING id IS NULL OR n > 1
    UNION ALL
    SELECT table_name, 'unique', count(*) FROM dimensions GROUP BY table_name, name HAVING count(name) > 1
    UNION ALL
    SELECT table_name, 'length', count(*) FROM dimensions WHERE length(name) > 255 GROUP BY table_name, name
    UNION ALL
    SELECT 'sensor', 'foreign key', count(*) FROM sensor ANTI JOIN department USING (department_id)
    WHERE department_id IS NOT NULL GROUP BY department_id
    UNION ALL
    SELECT table_name, 'foreign key', count(*) FROM facts ANTI JOIN product USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY table_name, product_id
    UNION ALL
    SELECT table_name, 'foreign key', count(*) FROM facts ANTI JOIN sensor USING (sensor_id)
    WHERE sensor_id IS NOT NULL GROUP BY table_name, sensor_id
), rules (table_name, rule) AS (
    VALUES ('department', 'primary key'), ('department', 'unique'), ('department', 'length'),
           ('product', 'primary key'), ('product', 'unique'), ('product', 'length'),
           ('sensor', 'primary key'), ('sensor', 'unique'), ('sensor', 'length'), ('sensor', 'foreign key'),
           ('datalog', 'primary key'), ('datalog', 'foreign key'),
           ('reading_log', 'primary key'), ('reading_log', 'foreign key')
)
SELECT table_name, rule, count(n) AS n_values, coalesce(sum(n), 0)::BIGINT AS n_rows
FROM rules LEFT JOIN broken USING (table_name, rule)
GROUP BY ALL
