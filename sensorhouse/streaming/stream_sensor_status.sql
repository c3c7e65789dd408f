SELECT sensor_serial, create_at AS last_at, department_name, product_name, product_expire,
       min(create_at) OVER (PARTITION BY sensor_serial) AS first_at,
       count(*) OVER (PARTITION BY sensor_serial) AS n_readings
FROM sensor_feed
WHERE sensor_serial IS NOT NULL AND create_at <= landed_at
QUALIFY row_number() OVER (
    PARTITION BY sensor_serial
    ORDER BY create_at DESC, landed_at DESC, product_name DESC NULLS LAST, product_expire DESC NULLS LAST,
             department_name DESC NULLS LAST
) = 1
