WITH counted AS (
    SELECT sensor_serial, date_trunc('minute', create_at) AS minute, product_name, count(*) AS n
    FROM sensor_feed WHERE sensor_serial IS NOT NULL AND create_at IS NOT NULL GROUP BY ALL
), observed AS (
    SELECT sensor_serial, minute, sum(n)::BIGINT AS n_rows,
           first(product_name ORDER BY product_name IS NULL, n DESC, product_name) AS product_name
    FROM counted GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('minute', minute, lead(minute) OVER (PARTITION BY sensor_serial ORDER BY minute)) - 1 AS gap
    FROM observed
)
SELECT sensor_serial, minute + to_minutes(age) AS minute, product_name,
       CASE age WHEN 0 THEN n_rows ELSE 0 END AS n_readings, age::INTEGER AS age_minutes
FROM (SELECT *, unnest(generate_series(0, CASE WHEN gap <= 10 THEN gap ELSE 0 END)) AS age FROM gaps)
