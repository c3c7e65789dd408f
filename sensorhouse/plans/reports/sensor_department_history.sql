WITH times AS (
    SELECT sensor_serial, create_at, department_name
    FROM sensor_feed
    WHERE sensor_serial IS NOT NULL AND department_name IS NOT NULL AND create_at IS NOT NULL
    GROUP BY sensor_serial, create_at, department_name
    QUALIFY row_number() OVER (PARTITION BY sensor_serial, create_at ORDER BY count(*) DESC, department_name) = 1
), changes AS (
    SELECT *, department_name IS DISTINCT FROM lag(department_name) OVER in_time AS changed
    FROM times
    WINDOW in_time AS (PARTITION BY sensor_serial ORDER BY create_at)
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY sensor_serial ORDER BY create_at))::INT AS version FROM changes
)
SELECT sensor_serial, version, department_name, min(create_at) AS valid_from,
       lead(min(create_at)) OVER (PARTITION BY sensor_serial ORDER BY version) AS valid_to, count(*) AS n_times
FROM numbered
GROUP BY sensor_serial, version, department_name
