SELECT log_id, create_at, product_id, sensor_id, product_expire
FROM (SELECT *, count(*) OVER (PARTITION BY product_id, sensor_id, product_expire, create_at) AS n FROM datalog)
QUALIFY rank() OVER (PARTITION BY product_id, sensor_id, product_expire ORDER BY n DESC, create_at NULLS FIRST) = 1
