WITH sensor_days AS (
    SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY))::DATE AS day FROM sensor
), reported AS (
    SELECT sensor_serial, create_at::DATE AS day, count(DISTINCT date_trunc('minute', create_at)) AS n
    FROM sensor_feed
    WHERE create_at < TIMESTAMP '2023-01-31 00:01:00'
    GROUP BY ALL
)
SELECT sensor_id, day, department_id,
       CASE day WHEN DATE '2023-01-31' THEN 1 ELSE 1440 END AS minutes_expected,
       coalesce(n, 0)::INT AS minutes_reported,
       minutes_reported / minutes_expected AS completeness
FROM sensor_days LEFT JOIN reported USING (sensor_serial, day)
