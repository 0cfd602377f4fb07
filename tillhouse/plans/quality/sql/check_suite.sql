WITH keys (model, coluna, vals) AS (
    SELECT 'stg_customers', 'cpf', list(cpf) FROM ${stg_customers}
    UNION ALL SELECT 'dim_customer', 'cpf', list(cpf) FROM ${dim_customer}
    UNION ALL SELECT 'stg_products', 'produto_id', list(produto_id::VARCHAR) FROM ${stg_products}
    UNION ALL SELECT 'dim_product', 'produto_id', list(produto_id::VARCHAR) FROM ${dim_product}
    UNION ALL SELECT 'stg_order_lines_merge', 'item_id', list(item_id::VARCHAR)
        FROM ${stg_order_lines_merge}
    UNION ALL SELECT 'fct_order_lines', 'item_id', list(item_id::VARCHAR) FROM ${fct_order_lines}
    UNION ALL SELECT 'stg_api_orders_merge', 'pedido_id', list(pedido_id::VARCHAR)
        FROM ${stg_api_orders_merge}
    UNION ALL SELECT 'fct_api_orders', 'pedido_id', list(pedido_id::VARCHAR) FROM ${fct_api_orders}
    UNION ALL SELECT 'historico_clientes', 'scd_id', list(scd_id::VARCHAR) FROM historico_clientes
), results (model, check_name, failures) AS (
    SELECT model, 'not_null_' || coluna, coalesce(len(vals) - list_count(vals), 0) FROM keys
    UNION ALL SELECT model, 'unique_' || coluna,
        coalesce(len(list_filter(map_values(list_histogram(vals)), lambda n: n > 1)), 0) FROM keys
    UNION ALL SELECT 'stg_customers', 'not_null_cliente_id', count(*) - count(cliente_id)
        FROM ${stg_customers}
    UNION ALL SELECT 'historico_clientes', 'not_null_cpf', count(*) - count(cpf)
        FROM historico_clientes
    UNION ALL SELECT 'stg_competitor_prices', 'not_null_produto_nome',
        count(*) - count(produto_nome) FROM ${stg_competitor_prices}
    UNION ALL SELECT 'stg_competitor_prices', 'not_null_concorrente', count(*) - count(concorrente)
        FROM ${stg_competitor_prices}
    UNION ALL SELECT 'daily_revenue_mart', 'not_null_data', count(*) - count(data)
        FROM ${daily_revenue_mart}
    UNION ALL SELECT 'fct_api_orders', 'check_order_status', count(*) FROM ${check_order_status}
    UNION ALL SELECT 'daily_revenue_mart', 'check_mart_grain', count(*) FROM ${check_mart_grain}
    UNION ALL SELECT 'historico_clientes', 'check_history_overlaps', count(*)
        FROM ${check_history_overlaps}
    UNION ALL SELECT 'fct_order_lines', 'check_orphan_rate', count(*)
        FROM ${check_orphan_rate} WHERE warn AND dt = (SELECT max(dt) FROM raw_itens_pedido)
)
SELECT model, check_name,
    CASE WHEN check_name = 'check_orphan_rate' THEN 'warn' ELSE 'error' END AS severity,
    failures::BIGINT AS failures, failures = 0 AS passed
FROM results
