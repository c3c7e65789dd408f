-- Without file, whose names are free.
SELECT log_id, create_at, product_id, sensor_id, product_expire, create_at::DATE AS day FROM reading_log
