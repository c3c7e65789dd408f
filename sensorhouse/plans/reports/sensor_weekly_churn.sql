WITH active AS (
    SELECT DISTINCT department_name, sensor_serial, date_trunc('week', create_at)::DATE AS week_start
    FROM sensor_feed
    WHERE department_name IS NOT NULL AND sensor_serial IS NOT NULL AND create_at IS NOT NULL
), marked AS (
    SELECT department_name, a.week_start,
           min(o.week_start) = a.week_start AS is_new,
           bool_or(o.week_start = a.week_start - 7) AS stays,
           NOT bool_or(o.week_start = a.week_start + 7) AS leaves
    FROM active a JOIN active o USING (department_name, sensor_serial)
    GROUP BY department_name, sensor_serial, a.week_start
)
SELECT department_name, week_start, count(*) AS n_active, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (stays) AS n_staying, count(*) FILTER (NOT is_new AND NOT stays) AS n_back,
       count(*) FILTER (leaves) AS n_leaving
FROM marked
GROUP BY ALL
