WITH items AS (
    SELECT * FROM ${typed_order_lines} WHERE dt = (SELECT max(dt) FROM raw_itens_pedido)
), orders AS (
    SELECT * FROM ${typed_api_orders} WHERE dt = (SELECT max(dt) FROM raw_pedidos_api)
), counts (tabela, coluna, total, filled, typed_rows) AS (
    SELECT 'raw_clientes', 'data_cadastro', count(*), count(data_cadastro), count(registered)
        FROM ${newest_customers}
        LEFT JOIN (SELECT DISTINCT data_cadastro, registered FROM ${ranked_registrations})
            USING (data_cadastro)
    UNION ALL SELECT 'raw_produtos', 'preco_tabela', count(*), count(preco_tabela),
        (SELECT count(preco_tabela) FROM ${stg_products}) FROM ${newest_products}
    UNION ALL SELECT 'raw_produtos', 'ativo', count(*), count(ativo),
        (SELECT count(ativo) FROM ${stg_products}) FROM ${newest_products}
    UNION ALL SELECT 'raw_itens_pedido', 'data_item', count(*), count(data_item), count(sold_at)
        FROM items
    UNION ALL SELECT 'raw_itens_pedido', 'valor_unitario', count(*), count(valor_unitario),
        count(price) FROM items
    UNION ALL SELECT 'raw_pedidos_api', 'data_pedido', count(*), count(data_pedido),
        count(placed_at) FROM orders
    UNION ALL SELECT 'raw_pedidos_api', 'updated_at', count(*), count(updated_at),
        count(changed_at) FROM orders
    UNION ALL SELECT 'raw_pedidos_api', 'valor_unitario', count(*), count(valor_unitario),
        count(price) FROM orders
)
SELECT tabela, coluna, total - filled AS null_rows, filled - typed_rows AS lost_rows, typed_rows
FROM counts
