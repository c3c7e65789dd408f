WITH readings AS (
    SELECT DISTINCT department_name, sensor_serial, create_at, product_name, product_expire
    FROM sensor_feed
    WHERE landed_at BETWEEN create_at AND create_at + INTERVAL 72 HOUR
)
SELECT department_name, product_name,
       a.sensor_serial AS first_serial, a.create_at AS first_at, a.product_expire AS first_expire,
       b.sensor_serial AS second_serial, b.create_at AS second_at, b.product_expire AS second_expire
FROM readings a JOIN readings b USING (department_name, product_name)
WHERE a.sensor_serial <> b.sensor_serial
  AND b.create_at > a.create_at AND b.create_at <= a.create_at + INTERVAL 2 MINUTE
  AND abs(epoch_us(a.product_expire) - epoch_us(b.product_expire)) > 3 * 86400000000
