SELECT department_name,
       (row_number() OVER (PARTITION BY department_name ORDER BY count(*) DESC, product_name))::INT AS place,
       product_name, count(*) AS n_readings,
       count(*) / sum(count(*)) OVER (PARTITION BY department_name) AS share
FROM sensor_feed
WHERE department_name IS NOT NULL AND product_name IS NOT NULL
GROUP BY department_name, product_name
QUALIFY place <= 5
