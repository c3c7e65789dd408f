SELECT (SELECT coalesce(max(log_id), 0) FROM reading_log) + row_number() OVER (
           ORDER BY create_at NULLS FIRST, sensor_serial NULLS FIRST, product_name NULLS FIRST,
                    product_expire NULLS FIRST, department_name NULLS FIRST
       ) AS log_id,
       create_at, sensor_serial, product_name, product_expire, department_name
FROM sensor_feed
