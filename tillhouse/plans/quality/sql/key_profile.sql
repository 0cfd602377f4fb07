SELECT tabela, candidate, coalesce(total, 0)::BIGINT AS row_count, distinct_keys,
    row_count - distinct_keys AS surplus_rows, coalesce(largest, 0) AS largest_group
FROM (
    SELECT 'raw_clientes', 'cliente_id', sum(n), count(n), max(n)
        FROM (SELECT count(*) AS n FROM ${newest_customers} GROUP BY cliente_id)
    UNION ALL SELECT 'raw_clientes', 'cpf', sum(n), count(n), max(n)
        FROM (SELECT count(*) AS n FROM ${newest_customers} GROUP BY cpf)
    UNION ALL SELECT 'raw_clientes', 'email', sum(n), count(n), max(n)
        FROM (SELECT count(*) AS n FROM ${newest_customers} GROUP BY email)
    UNION ALL SELECT 'raw_clientes', 'nome+cpf', sum(n), count(n), max(n)
        FROM (SELECT count(*) AS n FROM ${newest_customers} GROUP BY nome, cpf)
    UNION ALL SELECT 'raw_produtos', 'produto_id', sum(n), count(n), max(n)
        FROM (SELECT count(*) AS n FROM ${newest_products} GROUP BY produto_id)
    UNION ALL SELECT 'raw_produtos', 'nome_produto', sum(n), count(n), max(n)
        FROM (SELECT count(*) AS n FROM ${newest_products} GROUP BY nome_produto)
    UNION ALL SELECT 'raw_itens_pedido', 'item_id', sum(n), count(n), max(n)
        FROM (SELECT count(*) AS n FROM ${newest_order_lines} GROUP BY item_id)
    UNION ALL SELECT 'raw_itens_pedido', 'pedido_id', sum(n), count(n), max(n)
        FROM (SELECT count(*) AS n FROM ${newest_order_lines} GROUP BY pedido_id)
    UNION ALL SELECT 'raw_itens_pedido', 'pedido_id+produto_id', sum(n), count(n), max(n)
        FROM (SELECT count(*) AS n FROM ${newest_order_lines} GROUP BY pedido_id, produto_id)
    UNION ALL SELECT 'raw_pedidos_api', 'pedido_id', sum(n), count(n), max(n)
        FROM (SELECT count(*) AS n FROM ${newest_api_orders} GROUP BY pedido_id)
) AS sizes (tabela, candidate, total, distinct_keys, largest)
