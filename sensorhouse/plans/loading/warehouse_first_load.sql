WITH kept AS (
    SELECT * FROM sensor_feed
    WHERE length(department_name) <= 255 AND length(sensor_serial) <= 255 AND length(product_name) <= 255
      AND product_expire IS NOT NULL
), totals AS (
    SELECT 'department' AS table_name, count(DISTINCT department_name) AS n FROM kept
    UNION ALL SELECT 'product', count(DISTINCT product_name) FROM kept
    UNION ALL SELECT 'sensor', count(DISTINCT sensor_serial) FROM kept
    UNION ALL SELECT 'datalog', count(*) FROM kept
)
SELECT 1 AS run, table_name, n AS rows_added, n AS rows_total FROM totals
UNION ALL
SELECT 2, table_name, 0, n FROM totals
