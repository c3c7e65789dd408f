SELECT department_name, window_start, count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
       min(product_expire) FILTER (NOT is_late) AS first_expire
FROM (
    SELECT *, date_trunc('hour', create_at) AS window_start, landed_at > window_start + INTERVAL 2 HOUR AS is_late
    FROM sensor_feed
    WHERE create_at IS NOT NULL
)
GROUP BY ALL
