SELECT below + 1 AS first_missing, log_id - 1 AS last_missing, before_at, create_at AS after_at
FROM (
    SELECT *, lag(log_id) OVER by_id AS below, lag(create_at) OVER by_id AS before_at
    FROM reading_log
    WINDOW by_id AS (ORDER BY log_id)
)
WHERE below + 1 < log_id
