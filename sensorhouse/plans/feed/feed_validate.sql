SELECT * FROM (
    SELECT *,
           CASE WHEN department_name IS NULL OR sensor_serial IS NULL OR create_at IS NULL
                     OR product_name IS NULL OR product_expire IS NULL THEN 'missing_value'
                WHEN greatest(length(department_name), length(sensor_serial), length(product_name)) > 255
                     THEN 'too_long'
                WHEN NOT (regexp_full_match(department_name, '[a-z]{32}')
                          AND regexp_full_match(sensor_serial, '[a-z]{64}')
                          AND regexp_full_match(product_name, '[a-z]{16}')) THEN 'bad_name'
                WHEN create_at <> date_trunc('minute', create_at) THEN 'off_minute'
                WHEN create_at > landed_at THEN 'future'
                WHEN (epoch_us(product_expire) - epoch_us(create_at))
                     NOT IN (87 * 86400000000, 88 * 86400000000, 89 * 86400000000) THEN 'bad_expiry'
           END AS reason
    FROM sensor_feed
)
WHERE reason IS NOT NULL
