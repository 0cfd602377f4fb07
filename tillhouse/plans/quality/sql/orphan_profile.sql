WITH used (tabela, coluna, id) AS (
    SELECT 'raw_itens_pedido', 'cliente_id', cliente_id FROM ${newest_order_lines}
    UNION ALL SELECT 'raw_itens_pedido', 'produto_id', produto_id FROM ${newest_order_lines}
    UNION ALL SELECT 'raw_pedidos_api', 'cliente_id', cliente_id FROM ${newest_api_orders}
    UNION ALL SELECT 'raw_pedidos_api', 'produto_id', produto_id FROM ${newest_api_orders}
), known (master_column, master_id) AS (
    SELECT 'cliente_id', cliente_id FROM ${newest_customers}
    UNION SELECT 'produto_id', produto_id FROM ${newest_products}
)
SELECT tabela, coluna, count(is_real) AS row_count, row_count - count(master_id) AS orphan_rows,
    count(DISTINCT id) FILTER (master_id IS NULL) AS orphan_ids,
    100 * orphan_rows / nullif(row_count, 0) AS orphan_pct,
    min(id) AS fact_min, max(id) AS fact_max,
    (SELECT min(master_id) FROM known WHERE master_column = coluna) AS master_min,
    (SELECT max(master_id) FROM known WHERE master_column = coluna) AS master_max
FROM (
    SELECT *, 1 AS is_real FROM used
    UNION ALL SELECT 'raw_itens_pedido', unnest(['cliente_id', 'produto_id']), NULL, NULL
    UNION ALL SELECT 'raw_pedidos_api', unnest(['cliente_id', 'produto_id']), NULL, NULL
)
LEFT JOIN known ON master_column = coluna AND master_id = id
GROUP BY tabela, coluna
