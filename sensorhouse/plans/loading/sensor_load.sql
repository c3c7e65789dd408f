-- Without the two id columns, whose new values are free.
WITH candidates AS (
    SELECT DISTINCT sensor_serial, department_name
    FROM sensor_feed
    WHERE length(sensor_serial) <= 255 AND length(department_name) <= 255
)
SELECT sensor_serial, department_name,
       CASE WHEN EXISTS (SELECT 1 FROM sensor s WHERE s.sensor_serial = c.sensor_serial) THEN 'moved'
            WHEN (SELECT count(*) FROM candidates o WHERE o.sensor_serial = c.sensor_serial) > 1 THEN 'ambiguous'
            ELSE 'added' END AS status
FROM candidates c
ANTI JOIN (SELECT * FROM sensor JOIN department USING (department_id)) USING (sensor_serial, department_name)
