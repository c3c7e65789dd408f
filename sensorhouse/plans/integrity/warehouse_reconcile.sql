WITH counts AS (
    SELECT create_at::DATE AS day, count(*) FILTER (is_fed) AS f, count(*) FILTER (NOT is_fed) AS s
    FROM (
        SELECT sensor_serial, product_name, create_at, product_expire, true AS is_fed FROM sensor_feed
        UNION ALL
        SELECT sensor_serial, product_name, create_at, product_expire, false
        FROM reading_log LEFT JOIN sensor USING (sensor_id) LEFT JOIN product USING (product_id)
    )
    GROUP BY sensor_serial, product_name, create_at, product_expire
)
SELECT day, sum(f)::BIGINT AS n_feed, sum(s)::BIGINT AS n_stored, sum(least(f, s))::BIGINT AS n_matched,
       sum(f - least(f, s))::BIGINT AS n_missing, sum(s - least(f, s))::BIGINT AS n_extra
FROM counts
GROUP BY day
