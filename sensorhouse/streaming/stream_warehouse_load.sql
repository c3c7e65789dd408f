-- Without the column log_id, whose values are free.
SELECT create_at, sensor_serial, product_name, product_expire
FROM sensor_feed
WHERE greatest(0, length(department_name), length(sensor_serial), length(product_name)) <= 255
