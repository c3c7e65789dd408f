SELECT table_name, name, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(*) AS n_rows
FROM (
    SELECT 'department' AS table_name, department_name AS name, landed_at
    FROM sensor_feed ANTI JOIN department USING (department_name)
    UNION ALL
    SELECT 'product', product_name, landed_at FROM sensor_feed ANTI JOIN product USING (product_name)
    UNION ALL
    SELECT 'sensor', sensor_serial, landed_at FROM sensor_feed ANTI JOIN sensor USING (sensor_serial)
)
WHERE name IS NOT NULL
GROUP BY ALL
