WITH gaps AS (
    SELECT sensor_serial, minute + INTERVAL 1 MINUTE AS gap_from,
           datediff('minute', minute, lead(minute) OVER (PARTITION BY sensor_serial ORDER BY minute)) - 1 AS gap
    FROM (SELECT DISTINCT sensor_serial, date_trunc('minute', create_at) AS minute FROM sensor_feed)
    WHERE sensor_serial IS NOT NULL AND minute IS NOT NULL
)
SELECT sensor_serial, count(*) AS n_minutes,
       count(*) FILTER (gap BETWEEN 1 AND 10) AS n_dropouts,
       coalesce(sum(gap) FILTER (gap <= 10), 0)::BIGINT AS dropped_minutes,
       count(*) FILTER (gap > 10) AS n_stops,
       coalesce(max(gap), 0) AS longest_gap,
       first(gap_from ORDER BY gap DESC, gap_from) FILTER (gap > 0) AS longest_gap_from
FROM gaps
GROUP BY sensor_serial
