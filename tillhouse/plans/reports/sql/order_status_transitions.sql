WITH states AS (
    SELECT pedido_id, dt, status, changed_at
    FROM ${typed_api_orders}
    WHERE pedido_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pedido_id, dt ORDER BY changed_at DESC NULLS LAST, status NULLS LAST)
)
SELECT later.dt, earlier.status AS from_status, later.status AS to_status, count(*) AS order_count,
    count(*) FILTER (later.changed_at < earlier.changed_at) AS backdated
FROM states AS later
ASOF JOIN states AS earlier ON later.pedido_id = earlier.pedido_id AND later.dt > earlier.dt
GROUP BY later.dt, earlier.status, later.status
HAVING earlier.status IS DISTINCT FROM later.status
