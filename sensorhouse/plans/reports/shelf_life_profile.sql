SELECT product_name,
       count(*) FILTER (days = 87) AS n_87,
       count(*) FILTER (days = 88) AS n_88,
       count(*) FILTER (days = 89) AS n_89,
       count(*) FILTER (days <= 0) AS n_expired,
       count(*) FILTER (days > 0 AND days NOT IN (87, 88, 89)) AS n_other,
       count(*) FILTER (days IS NULL) AS n_unknown,
       median(days) AS median_days
FROM (SELECT product_name, (epoch_us(product_expire) - epoch_us(create_at)) / 86400000000 AS days FROM sensor_feed)
WHERE product_name IS NOT NULL
GROUP BY product_name
