WITH ids AS (
    SELECT 'sensor_staged' AS table_name, sensor_id AS id, count(*) AS n_rows, count(DISTINCT s) AS n_versions
    FROM sensor_staged s GROUP BY sensor_id
    UNION ALL
    SELECT 'reading_staged', log_id, count(*), count(DISTINCT r)
    FROM reading_staged r GROUP BY log_id
)
SELECT *, CASE WHEN id IS NULL THEN 'null' WHEN n_versions = 1 THEN 'repeated' ELSE 'conflicting' END AS problem
FROM ids
WHERE id IS NULL OR n_rows > 1
