SELECT log_id, department_name, sensor_serial, create_at, product_name, product_expire
FROM reading_log
LEFT JOIN product USING (product_id)
LEFT JOIN sensor USING (sensor_id)
LEFT JOIN department USING (department_id)
