SELECT coalesce(strftime(create_at, '%Y-%m-%d %H-00-00'), 'unknown') AS label,
       count(*) AS n_rows,
       count(DISTINCT sensor_serial) AS n_sensors,
       min(create_at) AS first_at,
       max(create_at) AS last_at
FROM sensor_feed
GROUP BY ALL
