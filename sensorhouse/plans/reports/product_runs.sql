WITH readings AS (
    SELECT sensor_serial, product_name, date_trunc('minute', create_at) AS minute, product_expire,
           minute - to_minutes(dense_rank() OVER (PARTITION BY sensor_serial, product_name ORDER BY minute)) AS run
    FROM sensor_feed
    WHERE sensor_serial IS NOT NULL AND product_name IS NOT NULL AND create_at IS NOT NULL
)
SELECT sensor_serial, product_name, min(minute) AS first_minute, max(minute) AS last_minute,
       count(*) AS n_readings, min(product_expire) AS first_expire
FROM readings
GROUP BY sensor_serial, product_name, run
