WITH names AS (
    SELECT 'department_name' AS column_name, department_name AS value FROM sensor_feed
    UNION ALL SELECT 'sensor_serial', sensor_serial FROM sensor_feed
    UNION ALL SELECT 'product_name', product_name FROM sensor_feed
)
SELECT column_name, value, length(value)::INT AS n_chars, count(*) AS n_rows,
       CASE WHEN regexp_full_match(substr(value, 256), ' +') THEN 'cut' ELSE 'rejected' END AS verdict,
       CASE WHEN regexp_full_match(substr(value, 256), ' +') THEN substr(value, 1, 255) END AS stored_value
FROM names
WHERE length(value) > 255
GROUP BY column_name, value
