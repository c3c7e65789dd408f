WITH accepted AS (
    SELECT * FROM (
        SELECT * FROM (SELECT DISTINCT * FROM reading_staged)
        QUALIFY count(*) OVER (PARTITION BY log_id) = 1
    )
    WHERE log_id IS NOT NULL
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM product))
      AND (sensor_id IS NULL OR sensor_id IN (SELECT sensor_id FROM sensor))
)
SELECT *, 'unchanged' AS action FROM reading_log ANTI JOIN accepted USING (log_id)
UNION ALL
SELECT a.*,
       CASE WHEN r.log_id IS NULL THEN 'inserted'
            WHEN a.create_at IS NOT DISTINCT FROM r.create_at AND a.product_id IS NOT DISTINCT FROM r.product_id
             AND a.sensor_id IS NOT DISTINCT FROM r.sensor_id
             AND a.product_expire IS NOT DISTINCT FROM r.product_expire THEN 'unchanged'
            ELSE 'updated' END
FROM accepted a LEFT JOIN reading_log r ON r.log_id = a.log_id
