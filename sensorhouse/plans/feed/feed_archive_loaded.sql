WITH stored AS (
    SELECT DISTINCT sensor_serial, product_name, create_at, product_expire, true AS is_stored
    FROM reading_log LEFT JOIN sensor USING (sensor_id) LEFT JOIN product USING (product_id)
), states AS (
    SELECT file_name, landed_at,
           CASE WHEN greatest(length(department_name), length(f.sensor_serial), length(f.product_name)) > 255
                THEN 'refused' WHEN is_stored THEN 'stored' ELSE 'pending' END AS state
    FROM sensor_feed f LEFT JOIN stored s
      ON f.sensor_serial IS NOT DISTINCT FROM s.sensor_serial AND f.product_name IS NOT DISTINCT FROM s.product_name
     AND f.create_at IS NOT DISTINCT FROM s.create_at AND f.product_expire IS NOT DISTINCT FROM s.product_expire
)
SELECT file_name, landed_at, CASE WHEN bool_or(state = 'pending') THEN 'landing' ELSE 'archive' END AS place,
       count(*) AS n_rows, count(*) FILTER (state = 'stored') AS n_stored,
       count(*) FILTER (state = 'refused') AS n_refused, count(*) FILTER (state = 'pending') AS n_pending
FROM states GROUP BY file_name, landed_at
