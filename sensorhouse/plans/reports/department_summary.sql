SELECT d.department_id, d.department_name, count(log_id) AS n_readings,
       count(DISTINCT r.sensor_id) AS n_sensors, count(DISTINCT product_id) AS n_products,
       min(product_expire) AS first_expire, max(product_expire) AS last_expire
FROM reading_log r
LEFT JOIN sensor s ON s.sensor_id = r.sensor_id
FULL JOIN department d ON d.department_id = s.department_id
GROUP BY ALL
