WITH marked AS (
    SELECT *,
           EXISTS (SELECT 1 FROM sensor s WHERE s.sensor_serial = f.sensor_serial)
           AND NOT EXISTS (
               SELECT 1 FROM sensor s JOIN department d USING (department_id)
               WHERE s.sensor_serial = f.sensor_serial AND d.department_name = f.department_name
           ) AS misfiled
    FROM sensor_feed f
), serials AS (
    SELECT file_name, landed_at, count(*) AS n_rows,
           sensor_serial IS NOT NULL AND (bool_or(misfiled) OR count(DISTINCT [department_name]) > 1) AS clashes,
           bool_or(length(department_name) > 255) AS long_department,
           bool_or(length(product_name) > 255) AS long_product,
           length(sensor_serial) > 255 AS long_serial
    FROM marked
    GROUP BY file_name, landed_at, sensor_serial
)
SELECT file_name, landed_at, sum(n_rows)::BIGINT AS n_rows, count(*) FILTER (clashes) AS n_clashes,
       CASE WHEN bool_or(long_department) THEN 'department'
            WHEN bool_or(long_product) THEN 'product'
            WHEN bool_or(long_serial) OR bool_or(clashes) THEN 'sensor'
            ELSE 'none' END AS stops_at
FROM serials
GROUP BY file_name, landed_at
