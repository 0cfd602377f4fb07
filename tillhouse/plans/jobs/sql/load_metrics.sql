WITH loaded (tabela, dt, strategy) AS (
    SELECT 'raw_precos_concorrentes', dt, parser_strategy FROM raw_precos_concorrentes
    UNION ALL SELECT 'raw_clientes', dt, NULL FROM raw_clientes
    UNION ALL SELECT 'raw_produtos', dt, NULL FROM raw_produtos
    UNION ALL SELECT 'raw_itens_pedido', dt, NULL FROM raw_itens_pedido
    UNION ALL SELECT 'raw_pedidos_api', dt, NULL FROM raw_pedidos_api
), sizes AS (
    SELECT tabela, dt, count(*) AS n,
        string_agg(DISTINCT strategy, ',' ORDER BY strategy) AS strategies,
        sum((strategy = 'fallback')::INT)::BIGINT AS fallback_rows
    FROM loaded
    GROUP BY tabela, dt
), runs AS (
    SELECT DISTINCT own.tabela, run.dt FROM sizes AS own JOIN sizes AS run ON run.dt >= own.dt
)
SELECT tabela, coalesce(n, 0) AS reported_rows, coalesce(n, 0) AS loaded_rows, strategies,
    fallback_rows, dt
FROM runs
LEFT JOIN sizes USING (tabela, dt)
