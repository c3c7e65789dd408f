WITH timed AS (
    SELECT *, CASE product_expire WHEN create_at + INTERVAL 87 DAY THEN 87
                                  WHEN create_at + INTERVAL 88 DAY THEN 88
                                  WHEN create_at + INTERVAL 89 DAY THEN 89 END AS valid_days
    FROM sensor_feed
    WHERE create_at IS NOT NULL
), usual AS (
    SELECT product_name, first(valid_days ORDER BY n DESC, valid_days) AS days
    FROM (SELECT product_name, valid_days, count(*) AS n FROM timed WHERE valid_days IS NOT NULL GROUP BY ALL)
    GROUP BY product_name
)
SELECT sensor_serial, create_at, product_name, product_expire AS old_expire,
       coalesce(days, 87) AS shelf_days, create_at + to_days(coalesce(days, 87)) AS new_expire
FROM timed LEFT JOIN usual USING (product_name)
WHERE valid_days IS NULL
