SELECT tabela, coluna, regexp_replace(cell, '[0-9]', '9', 'g') AS shape, count(*) AS row_count,
    min(cell) AS example
FROM (
    SELECT 'raw_clientes', 'cpf', cpf FROM ${newest_customers}
    UNION ALL SELECT 'raw_clientes', 'data_cadastro', data_cadastro FROM ${newest_customers}
    UNION ALL SELECT 'raw_produtos', 'preco_tabela', preco_tabela FROM ${newest_products}
    UNION ALL SELECT 'raw_itens_pedido', 'data_item', data_item FROM ${newest_order_lines}
    UNION ALL SELECT 'raw_pedidos_api', 'data_pedido', data_pedido FROM ${newest_api_orders}
    UNION ALL SELECT 'raw_pedidos_api', 'updated_at', updated_at FROM ${newest_api_orders}
) AS cells (tabela, coluna, cell)
WHERE cell IS NOT NULL
GROUP BY ALL
