SELECT CASE grouping(department_id, product_id, day) WHEN 0 THEN 'day' WHEN 1 THEN 'product'
                                                     WHEN 3 THEN 'department' ELSE 'total' END AS level,
       department_id, product_id, day, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors
FROM (SELECT *, create_at::DATE AS day FROM reading_log LEFT JOIN sensor USING (sensor_id))
GROUP BY ROLLUP (department_id, product_id, day)
HAVING count(*) > 0
