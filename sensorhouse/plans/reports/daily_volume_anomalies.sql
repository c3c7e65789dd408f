WITH counts AS (
    SELECT department_name, create_at::DATE AS day, count(*) AS n
    FROM sensor_feed
    WHERE department_name IS NOT NULL AND day BETWEEN DATE '2023-01-01' AND DATE '2023-01-30'
    GROUP BY ALL
), volumes AS (
    SELECT department_name, day, coalesce(n, 0) AS n
    FROM (
        SELECT department_name,
               unnest(generate_series(DATE '2023-01-01', DATE '2023-01-30', INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT DISTINCT department_name FROM counts)
    )
    LEFT JOIN counts USING (department_name, day)
)
SELECT v.department_name, v.day, v.n AS n_readings, avg(e.n) AS usual,
       CASE WHEN v.n * count(*) > 3 * sum(e.n) THEN 'high'
            WHEN 3 * v.n * count(*) < sum(e.n) THEN 'low'
            ELSE 'normal' END AS flag
FROM volumes v
JOIN volumes e ON e.department_name = v.department_name AND e.day < v.day AND isodow(e.day) = isodow(v.day)
GROUP BY v.department_name, v.day, v.n
