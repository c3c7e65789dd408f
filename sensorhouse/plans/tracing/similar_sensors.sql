WITH reads AS (
    SELECT *, count(*) OVER (PARTITION BY sensor_serial) AS size
    FROM (SELECT DISTINCT sensor_serial, product_name FROM sensor_feed)
    WHERE sensor_serial IS NOT NULL AND product_name IS NOT NULL
)
SELECT a.sensor_serial AS serial_a, b.sensor_serial AS serial_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM reads a JOIN reads b ON a.product_name = b.product_name AND a.sensor_serial < b.sensor_serial
WHERE a.size >= 5 AND b.size >= 5
GROUP BY a.sensor_serial, b.sensor_serial, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
