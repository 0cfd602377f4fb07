WITH sizes AS (SELECT dt, count(*) AS n FROM raw_itens_pedido GROUP BY dt),
calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM sizes
)
SELECT calendar.dt, coalesce(own.n, 0) AS row_count, 5000000::BIGINT AS expected_rows,
    row_count - earlier.n AS row_change, row_count = expected_rows AS passed
FROM calendar
LEFT JOIN sizes AS own ON own.dt = calendar.dt
ASOF LEFT JOIN sizes AS earlier ON calendar.dt > earlier.dt
