WITH clear_minutes AS (
    SELECT sensor_serial, date_trunc('minute', create_at) AS minute, min(product_name) AS product
    FROM sensor_feed
    WHERE sensor_serial IS NOT NULL AND product_name IS NOT NULL AND create_at IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT product_name) = 1
)
SELECT a.product AS from_product, b.product AS to_product, count(*) AS n_changeovers,
       count(DISTINCT a.sensor_serial) AS n_sensors,
       count(*) / sum(count(*)) OVER (PARTITION BY a.product) AS share
FROM clear_minutes a
JOIN clear_minutes b ON b.sensor_serial = a.sensor_serial AND b.minute = a.minute + INTERVAL 1 MINUTE
WHERE a.product <> b.product
GROUP BY a.product, b.product
