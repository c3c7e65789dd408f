SELECT sensor_serial, department_name AS other_department,
       first(department_name) OVER (
           PARTITION BY sensor_serial ORDER BY min(landed_at), department_name
       ) AS first_department,
       min(landed_at) AS alert_at, count(*) AS n_rows
FROM sensor_feed
WHERE sensor_serial IS NOT NULL AND department_name IS NOT NULL
GROUP BY sensor_serial, department_name
QUALIFY other_department <> first_department
