SELECT DISTINCT department_name, sensor_serial, create_at, product_name, product_expire
FROM sensor_feed
WHERE landed_at BETWEEN create_at AND create_at + INTERVAL 72 HOUR
