SELECT log_id, d.create_at AS loaded_at,
       count(DISTINCT f.create_at) AS n_candidates,
       CASE n_candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'restored' ELSE 'ambiguous' END AS status,
       CASE n_candidates WHEN 1 THEN min(f.create_at) END AS reading_at
FROM datalog d
LEFT JOIN sensor s USING (sensor_id)
LEFT JOIN product p USING (product_id)
LEFT JOIN sensor_feed f
       ON f.sensor_serial = s.sensor_serial AND f.product_name = p.product_name
      AND f.product_expire = d.product_expire AND f.landed_at <= d.create_at
GROUP BY log_id, d.create_at
