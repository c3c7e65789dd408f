WITH readings AS (
    SELECT create_at::DATE AS day, min(landed_at) < TIMESTAMP '2023-01-13 00:00:00' AS was_stored
    FROM sensor_feed
    WHERE create_at IS NOT NULL
    GROUP BY department_name, sensor_serial, create_at, product_name, product_expire
)
SELECT day, count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after,
       CASE WHEN bool_and(was_stored) THEN 'untouched'
            WHEN bool_or(was_stored) THEN 'rewritten'
            ELSE 'created' END AS action
FROM readings
GROUP BY day
