WITH last_readings AS (
    SELECT sensor_serial, max(create_at) AS last_at,
           first(product_name ORDER BY create_at DESC, product_name NULLS LAST) AS last_product,
           (SELECT epoch_us(max(landed_at)) FROM sensor_feed) - epoch_us(max(create_at)) AS silence
    FROM sensor_feed
    WHERE create_at <= landed_at
    GROUP BY sensor_serial
)
SELECT sensor_id, sensor_serial, department_id, last_at, last_product, silence // 3600000000 AS silent_hours
FROM sensor LEFT JOIN last_readings USING (sensor_serial)
WHERE last_at IS NULL OR silence > 168 * 3600000000
