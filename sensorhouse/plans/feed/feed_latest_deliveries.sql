WITH deliveries AS (
    SELECT file_name, landed_at, count(*) AS n_rows,
           list_sort(list((department_name, sensor_serial, create_at, product_name, product_expire))) AS content
    FROM sensor_feed
    GROUP BY file_name, landed_at
)
SELECT file_name,
       count(*) AS n_deliveries,
       min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       arg_max(n_rows, landed_at) AS rows_kept,
       (sum(n_rows) - arg_max(n_rows, landed_at))::BIGINT AS rows_dropped,
       arg_min(content, landed_at) IS DISTINCT FROM arg_max(content, landed_at) AS changed
FROM deliveries
GROUP BY file_name
