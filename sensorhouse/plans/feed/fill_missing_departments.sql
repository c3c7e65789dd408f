WITH witnesses AS (
    SELECT sensor_serial, create_at, min(department_name) AS department_name
    FROM sensor_feed
    WHERE sensor_serial IS NOT NULL AND create_at IS NOT NULL AND department_name IS NOT NULL
    GROUP BY ALL
)
SELECT f.sensor_serial, f.create_at, f.product_name, f.product_expire,
       coalesce(earlier.department_name, later.department_name) AS department_name,
       CASE WHEN earlier.department_name IS NOT NULL THEN 'earlier'
            WHEN later.department_name IS NOT NULL THEN 'later'
            ELSE 'none' END AS basis
FROM (SELECT * FROM sensor_feed WHERE department_name IS NULL) f
ASOF LEFT JOIN witnesses earlier ON f.sensor_serial = earlier.sensor_serial AND f.create_at >= earlier.create_at
ASOF LEFT JOIN witnesses later ON f.sensor_serial = later.sensor_serial AND f.create_at < later.create_at
