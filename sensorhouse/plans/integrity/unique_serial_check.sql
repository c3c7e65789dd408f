SELECT sensor_serial,
       count(DISTINCT sensor_id) + count(*) FILTER (sensor_id IS NULL) AS n_holders,
       list_sort(list_distinct(list(sensor_id))) AS sensor_ids,
       count(*) FILTER (is_staged) AS n_staged_rows,
       bool_or(NOT is_staged) AS is_stored
FROM (SELECT *, false AS is_staged FROM sensor UNION ALL SELECT *, true FROM sensor_staged)
WHERE sensor_serial IS NOT NULL
GROUP BY sensor_serial
HAVING n_holders > 1
