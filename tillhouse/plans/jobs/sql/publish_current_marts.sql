WITH runs AS (
    SELECT run_date,
        (SELECT max(dt) FROM raw_produtos WHERE dt <= run_date) AS products_dt,
        (SELECT max(dt) FROM raw_pedidos_api WHERE dt <= run_date) AS orders_dt
    FROM (SELECT DISTINCT dt AS run_date FROM raw_itens_pedido)
), sales AS (
    SELECT dt AS run_date, 'fct_order_lines' AS model, sold_at::DATE AS data, receita
    FROM ${typed_order_lines}
    UNION ALL
    SELECT run_date, 'fct_api_orders', placed_at::DATE, receita
    FROM ${typed_api_orders} JOIN runs ON dt = orders_dt
), figures (run_date, model, row_count, receita) AS (
    SELECT run_date, unnest(['fct_order_lines', 'fct_api_orders', 'daily_revenue_mart']), 0, 0
    FROM runs
    UNION ALL
    SELECT run_date, model, 1, receita FROM sales
    UNION ALL
    SELECT run_date, 'daily_revenue_mart', 1, sum(receita)
    FROM sales GROUP BY run_date, data, if(data IS NULL, model, NULL)
    UNION ALL
    SELECT run_date, 'dim_customer',
        (SELECT count(DISTINCT cpf) FROM raw_clientes WHERE dt <= run_date), NULL
    FROM runs
    UNION ALL
    SELECT run_date, 'dim_product', (SELECT count(*) FROM raw_produtos WHERE dt = products_dt), NULL
    FROM runs
)
SELECT run_date, model, sum(row_count)::BIGINT AS row_count, sum(receita) AS receita
FROM figures
GROUP BY ALL
