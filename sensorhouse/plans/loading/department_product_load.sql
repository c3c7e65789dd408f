-- Without the column id, whose new values are free.
WITH stored AS (
    SELECT 'department' AS table_name, department_name AS name, department_id AS stored_id FROM department
    UNION ALL
    SELECT 'product', product_name, product_id FROM product
), fed AS (
    SELECT 'department' AS table_name, department_name AS name FROM sensor_feed
    UNION
    SELECT 'product', product_name FROM sensor_feed
)
SELECT * FROM stored
UNION ALL
SELECT table_name, name, NULL
FROM fed ANTI JOIN stored USING (table_name, name)
WHERE coalesce(length(name), 0) <= 255
