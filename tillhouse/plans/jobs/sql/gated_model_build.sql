WITH runs AS (
    SELECT dt AS run_date,
        (SELECT max(dt) FROM raw_clientes WHERE raw_clientes.dt <= loads.dt) AS customer_dt,
        (SELECT max(dt) FROM raw_produtos WHERE raw_produtos.dt <= loads.dt) AS product_dt,
        (SELECT max(dt) FROM raw_pedidos_api WHERE raw_pedidos_api.dt <= loads.dt) AS order_dt
    FROM (SELECT DISTINCT dt FROM raw_itens_pedido) AS loads
), people AS (
    SELECT run_date, count(dt) AS n, count(dt) = count(cpf) AND count(dt) = count(cliente_id) AS ok
    FROM runs
    LEFT JOIN ${ranked_registrations} ON dt = customer_dt AND place = 1
    GROUP BY run_date
), bridge AS (
    SELECT run_date, count(dt) AS n
    FROM runs
    LEFT JOIN (SELECT DISTINCT dt, cliente_id, cpf FROM raw_clientes) ON dt = customer_dt
    GROUP BY run_date
), history AS (
    SELECT run_date, count(cpf) AS n, count(DISTINCT cpf) AS persons
    FROM runs
    LEFT JOIN ${customer_history_backfill} ON valid_from::DATE <= run_date
    GROUP BY run_date
), products AS (
    SELECT run_date, count(dt) AS n, count(dt) = count(DISTINCT produto_id) AS ok
    FROM runs
    LEFT JOIN raw_produtos ON dt = product_dt
    GROUP BY run_date
), quotes AS (
    SELECT run_date, count(dt) AS n,
        count(dt) = count(produto_nome) AND count(dt) = count(concorrente) AS ok
    FROM runs
    LEFT JOIN raw_precos_concorrentes ON dt <= run_date
    GROUP BY run_date
), orders AS (
    SELECT run_date, count(dt) AS n, count(dt) = count(DISTINCT pedido_id)
        AND 0 = count(*) FILTER (status NOT IN ('pago', 'pendente', 'cancelado', 'reembolsado'))
        AS ok
    FROM runs
    LEFT JOIN raw_pedidos_api ON dt = order_dt
    GROUP BY run_date
), items AS (
    SELECT dt AS run_date, count(*) AS n, count(*) = count(DISTINCT item_id) AS ok
    FROM raw_itens_pedido
    GROUP BY dt
), mart AS (
    SELECT run_date, count(DISTINCT data) + count(*) FILTER (data IS NULL) AS n,
        count(*) = count(data) AS ok
    FROM (
        SELECT DISTINCT dt AS run_date, sold_at::DATE AS data FROM ${typed_order_lines}
        UNION ALL
        SELECT DISTINCT run_date, placed_at::DATE
        FROM runs JOIN ${typed_api_orders} ON dt = order_dt
    )
    GROUP BY run_date
)
SELECT run_date, model,
    CASE WHEN NOT built THEN 'skipped' WHEN passed THEN 'ok' ELSE 'failed' END AS outcome,
    CASE WHEN built THEN size END AS row_count
FROM people
JOIN bridge USING (run_date)
JOIN history USING (run_date)
JOIN products USING (run_date)
JOIN quotes USING (run_date)
JOIN orders USING (run_date)
JOIN items USING (run_date)
JOIN mart USING (run_date),
LATERAL (VALUES
    ('stg_customers', true, people.ok, people.n),
    ('stg_products', true, products.ok, products.n),
    ('customer_id_bridge', true, true, bridge.n),
    ('stg_competitor_prices', true, quotes.ok, quotes.n),
    ('stg_api_orders', true, orders.ok, orders.n),
    ('stg_order_lines', products.ok, items.ok, items.n),
    ('customer_history_backfill', people.ok, true, history.n),
    ('dim_customer', people.ok, true, history.persons),
    ('dim_product', products.ok, true, products.n),
    ('fct_order_lines', products.ok AND items.ok, true, items.n),
    ('fct_api_orders', products.ok AND orders.ok, true, orders.n),
    ('daily_revenue_mart', products.ok AND items.ok AND orders.ok, mart.ok, mart.n)
) AS models (model, built, passed, size)
