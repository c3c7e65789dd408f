SELECT minute, coalesce(n_rows, 0) AS n_rows, coalesce(n_sensors, 0) AS n_sensors, file_landed_at
FROM generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2023-01-31 00:00:00', INTERVAL 1 MINUTE)
     AS spine (minute)
LEFT JOIN (
    SELECT date_trunc('minute', create_at) AS minute, count(*) AS n_rows, count(DISTINCT sensor_serial) AS n_sensors
    FROM sensor_feed GROUP BY ALL
) USING (minute)
LEFT JOIN (
    SELECT file_name, min(landed_at) AS file_landed_at FROM sensor_feed GROUP BY ALL
) ON file_name = strftime(minute, '%Y-%m-%d %H-%M-%S.parquet')
