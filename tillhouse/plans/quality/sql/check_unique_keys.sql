SELECT tabela, coluna, key_value, count(*) AS row_count
FROM (
    SELECT 'raw_clientes', 'cliente_id', cliente_id::VARCHAR FROM ${newest_customers}
    UNION ALL SELECT 'raw_clientes', 'cpf', cpf FROM ${newest_customers}
    UNION ALL SELECT 'raw_produtos', 'produto_id', produto_id::VARCHAR FROM ${newest_products}
    UNION ALL SELECT 'raw_itens_pedido', 'item_id', item_id::VARCHAR FROM ${newest_order_lines}
    UNION ALL SELECT 'raw_pedidos_api', 'pedido_id', pedido_id::VARCHAR FROM ${newest_api_orders}
) AS used (tabela, coluna, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
