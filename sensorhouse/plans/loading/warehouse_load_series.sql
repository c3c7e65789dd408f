WITH feed AS (
    SELECT *, date_trunc('week', landed_at)::DATE AS week_start,
           greatest(0, length(department_name), length(sensor_serial), length(product_name)) <= 255 AS kept
    FROM sensor_feed
), firsts AS (
    SELECT *,
           week_start = min(week_start) OVER (PARTITION BY kept, department_name) AS new_department,
           week_start = min(week_start) OVER (PARTITION BY kept, product_name) AS new_product,
           week_start = min(week_start) OVER (PARTITION BY kept, sensor_serial) AS new_sensor,
           week_start = min(week_start) OVER (
               PARTITION BY kept, sensor_serial, product_name, create_at, product_expire
           ) AS new_fact
    FROM feed
), runs AS (
    SELECT week_start,
           count(*) AS rows_read,
           count(*) FILTER (NOT kept) AS rows_set_aside,
           count(DISTINCT department_name) FILTER (kept AND new_department) AS new_departments,
           count(DISTINCT product_name) FILTER (kept AND new_product) AS new_products,
           count(DISTINCT sensor_serial) FILTER (kept AND new_sensor) AS new_sensors,
           count(*) FILTER (kept AND new_fact) AS facts_added
    FROM firsts
    GROUP BY week_start
)
SELECT *, (sum(facts_added) OVER (ORDER BY week_start))::BIGINT AS facts_total FROM runs
