WITH lags AS (
    SELECT landed_at,
           greatest(0, max(epoch_us(create_at)) OVER (
               ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(create_at)) AS micros
    FROM sensor_feed
    WHERE create_at <= landed_at
)
SELECT landed_at::DATE AS landing_day,
       count(*) AS n_rows,
       count(*) FILTER (micros > 0) AS n_out_of_order,
       count(*) FILTER (micros > 600000000) AS n_over_10_minutes,
       count(*) FILTER (micros > 3600000000) AS n_over_1_hour,
       count(*) FILTER (micros > 86400000000) AS n_over_1_day,
       max(micros) // 1000000 AS max_lag_seconds
FROM lags
GROUP BY ALL
