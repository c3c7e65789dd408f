-- Without log_id, which is free for inserted facts.
WITH latest AS (
    SELECT * FROM sensor_feed QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)
), truth AS (
    SELECT sensor_serial, product_name, create_at, product_expire,
           row_number() OVER (PARTITION BY sensor_serial, product_name, create_at, product_expire) AS copy
    FROM latest
    WHERE create_at::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
      AND (greatest(length(department_name), length(sensor_serial), length(product_name)) > 255) IS NOT TRUE
), facts AS (
    SELECT log_id, sensor_serial, product_name, create_at, product_expire,
           row_number() OVER (PARTITION BY sensor_serial, product_name, create_at, product_expire ORDER BY log_id) AS copy
    FROM reading_log LEFT JOIN sensor USING (sensor_id) LEFT JOIN product USING (product_id)
)
SELECT f.log_id AS stored_id, t.* EXCLUDE (copy)
FROM truth t LEFT JOIN facts f
  ON t.sensor_serial IS NOT DISTINCT FROM f.sensor_serial AND t.product_name IS NOT DISTINCT FROM f.product_name
 AND t.create_at = f.create_at AND t.product_expire IS NOT DISTINCT FROM f.product_expire AND t.copy = f.copy
UNION ALL
SELECT * EXCLUDE (copy) FROM facts WHERE (create_at::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-01-31') IS NOT TRUE
