SELECT department_name, window_start, count(*) AS n_rows, count(*) FILTER (is_faulty) AS n_faulty,
       n_faulty / n_rows AS fault_rate
FROM (
    SELECT department_name,
           time_bucket(INTERVAL 15 MINUTE, landed_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           sensor_serial IS NULL OR product_name IS NULL OR (product_expire IN (
               create_at + INTERVAL 87 DAY, create_at + INTERVAL 88 DAY, create_at + INTERVAL 89 DAY
           )) IS NOT TRUE AS is_faulty
    FROM sensor_feed
    WHERE department_name IS NOT NULL
)
GROUP BY department_name, window_start
HAVING n_rows >= 20 AND 20 * n_faulty > n_rows
