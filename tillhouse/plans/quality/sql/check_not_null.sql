SELECT tabela, coluna, dt, count(*) AS row_count, count(*) FILTER (lacking) AS failures,
    failures = 0 AS passed
FROM (
    SELECT 'raw_clientes', 'cliente_id', dt, cliente_id IS NULL FROM raw_clientes
    UNION ALL SELECT 'raw_clientes', 'cpf', dt, cpf IS NULL FROM raw_clientes
    UNION ALL SELECT 'raw_produtos', 'produto_id', dt, produto_id IS NULL FROM raw_produtos
    UNION ALL SELECT 'raw_itens_pedido', 'item_id', dt, item_id IS NULL FROM raw_itens_pedido
    UNION ALL SELECT 'raw_pedidos_api', 'pedido_id', dt, pedido_id IS NULL FROM raw_pedidos_api
    UNION ALL SELECT 'raw_precos_concorrentes', 'produto_nome', dt, produto_nome IS NULL
        FROM raw_precos_concorrentes
    UNION ALL SELECT 'raw_precos_concorrentes', 'concorrente', dt, concorrente IS NULL
        FROM raw_precos_concorrentes
) AS cells (tabela, coluna, dt, lacking)
GROUP BY tabela, coluna, dt
