WITH reports AS (
    SELECT department_name, sensor_serial, create_at, count(*) AS size,
           count(*) OVER (PARTITION BY department_name, sensor_serial, count(*)) AS frequency
    FROM sensor_feed
    WHERE department_name IS NOT NULL AND sensor_serial IS NOT NULL AND create_at IS NOT NULL
    GROUP BY department_name, sensor_serial, create_at, file_name, landed_at
), roster AS (
    SELECT department_name, sensor_serial, count(*) AS n_reports, first(size ORDER BY frequency DESC, size) AS slots,
           max(size) AS max_slots, min(create_at) AS first_at, max(create_at) AS last_at
    FROM reports
    GROUP BY ALL
)
SELECT *, (sum(slots) OVER (PARTITION BY department_name))::BIGINT AS department_slots FROM roster
