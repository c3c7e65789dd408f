-- Without the column sensor_id, whose new values are free.
WITH latest AS (
    SELECT sensor_serial, first(department_name ORDER BY create_at DESC, landed_at DESC, department_name) AS fed
    FROM sensor_feed
    WHERE length(sensor_serial) <= 255 AND length(department_name) <= 255 AND create_at IS NOT NULL
    GROUP BY sensor_serial
)
SELECT sensor_id AS stored_id, sensor_serial, d.department_name AS old_department,
       coalesce(fed, d.department_name) AS department_name,
       CASE WHEN sensor_id IS NULL THEN 'inserted'
            WHEN coalesce(fed, d.department_name) IS DISTINCT FROM d.department_name THEN 'updated'
            ELSE 'unchanged' END AS action
FROM sensor LEFT JOIN department d USING (department_id) FULL JOIN latest USING (sensor_serial)
