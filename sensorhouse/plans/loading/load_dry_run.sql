WITH feed AS (
    SELECT *, greatest(0, length(department_name), length(sensor_serial), length(product_name)) > 255 AS refused
    FROM sensor_feed
), stored_readings AS (
    SELECT * FROM reading_log LEFT JOIN sensor USING (sensor_id) LEFT JOIN product USING (product_id)
), candidates AS (
    SELECT 'department' AS table_name, bool_and(refused) AS refused,
           department_name IN (SELECT department_name FROM department) IS TRUE AS known
    FROM feed WHERE department_name IS NOT NULL GROUP BY department_name
    UNION ALL
    SELECT 'product', bool_and(refused), product_name IN (SELECT product_name FROM product) IS TRUE
    FROM feed WHERE product_name IS NOT NULL GROUP BY product_name
    UNION ALL
    SELECT 'sensor', bool_and(refused), sensor_serial IN (SELECT sensor_serial FROM sensor) IS TRUE
    FROM feed WHERE sensor_serial IS NOT NULL GROUP BY sensor_serial
    UNION ALL
    SELECT 'reading_log', refused, EXISTS (
        SELECT 1 FROM stored_readings r
        WHERE r.create_at IS NOT DISTINCT FROM f.create_at
          AND r.product_expire IS NOT DISTINCT FROM f.product_expire
          AND r.sensor_serial IS NOT DISTINCT FROM f.sensor_serial
          AND r.product_name IS NOT DISTINCT FROM f.product_name
    )
    FROM feed f
), sizes AS (
    SELECT 'department' AS table_name, count(*) AS n_stored FROM department
    UNION ALL SELECT 'product', count(*) FROM product
    UNION ALL SELECT 'sensor', count(*) FROM sensor
    UNION ALL SELECT 'reading_log', count(*) FROM reading_log
)
SELECT table_name, n_stored,
       count(refused) AS n_candidates,
       count(*) FILTER (refused) AS n_refused,
       count(*) FILTER (NOT refused AND known) AS n_known,
       count(*) FILTER (NOT refused AND NOT known) AS n_new
FROM sizes LEFT JOIN candidates USING (table_name)
GROUP BY ALL
