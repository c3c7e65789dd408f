WITH archive AS (
    SELECT department_name, sensor_serial,
           make_timestamp(create_at // 1000 - (create_at % 1000 < 0)::BIGINT) AS create_at,
           product_name,
           make_timestamp(product_expire // 1000 - (product_expire % 1000 < 0)::BIGINT) AS product_expire
    FROM feed_nanos
)
SELECT department_name, sensor_serial, create_at, product_name, product_expire, 'feed' AS origin
FROM sensor_feed
UNION ALL
SELECT *, 'archive'
FROM archive a
WHERE NOT EXISTS (
    SELECT 1 FROM sensor_feed f
    WHERE f.department_name IS NOT DISTINCT FROM a.department_name
      AND f.sensor_serial IS NOT DISTINCT FROM a.sensor_serial
      AND f.create_at IS NOT DISTINCT FROM a.create_at
      AND f.product_name IS NOT DISTINCT FROM a.product_name
      AND f.product_expire IS NOT DISTINCT FROM a.product_expire
)
