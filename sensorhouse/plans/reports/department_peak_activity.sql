WITH used AS (
    SELECT department_name, sensor_serial, create_at::DATE AS day, date_trunc('minute', create_at) AS minute
    FROM sensor_feed
    WHERE department_name IS NOT NULL AND sensor_serial IS NOT NULL AND create_at IS NOT NULL
)
SELECT department_name, day, n_sensors, count(*)::INT AS active_minutes, max(activity) AS peak_sensors,
       first(minute ORDER BY activity DESC, minute) AS peak_minute, avg(activity) AS mean_sensors
FROM (SELECT department_name, day, minute, count(DISTINCT sensor_serial) AS activity FROM used GROUP BY ALL)
JOIN (SELECT department_name, day, count(DISTINCT sensor_serial) AS n_sensors FROM used GROUP BY ALL)
USING (department_name, day)
GROUP BY department_name, day, n_sensors
