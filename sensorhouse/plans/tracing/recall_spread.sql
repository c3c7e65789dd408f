WITH RECURSIVE contacts AS (
    SELECT department_name, create_at::DATE AS day, sensor_serial, product_name, create_at, product_expire
    FROM sensor_feed
    WHERE department_name IS NOT NULL AND sensor_serial IS NOT NULL
      AND product_name IS NOT NULL AND create_at IS NOT NULL
), ends AS (
    SELECT *, 'sensor' AS kind, sensor_serial AS name, 'product' AS other_kind, product_name AS other_name FROM contacts
    UNION ALL
    SELECT *, 'product', product_name, 'sensor', sensor_serial FROM contacts
), reached AS (
    SELECT department_name, day, kind, name, create_at AS since FROM ends WHERE product_expire <= create_at
    UNION
    SELECT e.department_name, e.day, other_kind, other_name, min(e.create_at)
    FROM reached r
    JOIN ends e ON e.department_name = r.department_name AND e.day = r.day AND e.kind = r.kind AND e.name = r.name
               AND e.create_at >= r.since
    GROUP BY ALL
)
SELECT department_name, day, kind, name, tainted_from, count(*) AS n_tainted
FROM (SELECT department_name, day, kind, name, min(since) AS tainted_from FROM reached GROUP BY ALL)
JOIN ends USING (department_name, day, kind, name)
WHERE create_at >= tainted_from
GROUP BY ALL
