WITH keys AS (
    SELECT create_at AS load_at, [product_id, sensor_id, epoch_us(product_expire)]::VARCHAR AS key,
           count(*) AS n, min(log_id) AS low, max(log_id) AS high,
           create_at = min(create_at) OVER (PARTITION BY key) AS is_new,
           dense_rank() OVER (ORDER BY create_at) AS load
    FROM datalog
    WHERE create_at IS NOT NULL
    GROUP BY create_at, key
), dropped AS (
    SELECT load + 1 AS load, count(*) AS n_dropped
    FROM keys k
    WHERE NOT EXISTS (SELECT 1 FROM keys next WHERE next.key = k.key AND next.load = k.load + 1)
    GROUP BY ALL
)
SELECT load_at, sum(n)::BIGINT AS n_rows, count(*) AS n_keys, count(*) FILTER (is_new) AS n_new_keys,
       coalesce(sum(n) FILTER (NOT is_new), 0)::BIGINT AS n_replayed_rows,
       coalesce(max(n_dropped), 0) AS n_dropped_keys, min(low) AS min_log_id, max(high) AS max_log_id
FROM keys LEFT JOIN dropped USING (load)
GROUP BY load_at
