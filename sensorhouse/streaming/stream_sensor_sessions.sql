WITH starts AS (
    SELECT sensor_serial, create_at,
           (create_at <= lag(create_at) OVER (PARTITION BY sensor_serial ORDER BY create_at) + INTERVAL 10 MINUTE)
           IS NOT TRUE AS is_start
    FROM sensor_feed
    WHERE sensor_serial IS NOT NULL AND landed_at BETWEEN create_at AND create_at + INTERVAL 72 HOUR
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY sensor_serial ORDER BY create_at) AS session FROM starts
)
SELECT sensor_serial, min(create_at) AS first_at, max(create_at) AS last_at, count(*) AS n_readings
FROM numbered
GROUP BY sensor_serial, session
