WITH counts AS (
    SELECT 'department_name' AS column_name, department_name AS value, count(*) AS n FROM sensor_feed GROUP BY ALL
    UNION ALL SELECT 'sensor_serial', sensor_serial, count(*) FROM sensor_feed GROUP BY ALL
    UNION ALL SELECT 'product_name', product_name, count(*) FROM sensor_feed GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS n_empty,
       count(value) AS n_distinct,
       count(value) FILTER (n = 1) AS n_single,
       min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM (VALUES ('department_name'), ('sensor_serial'), ('product_name')) AS profiled (column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
