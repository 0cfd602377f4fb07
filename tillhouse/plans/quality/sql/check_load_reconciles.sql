WITH loaded AS (
    SELECT 'raw_clientes' AS tabela, dt, count(*) AS n FROM raw_clientes GROUP BY dt
    UNION ALL SELECT 'raw_produtos', dt, count(*) FROM raw_produtos GROUP BY dt
    UNION ALL SELECT 'raw_itens_pedido', dt, count(*) FROM raw_itens_pedido GROUP BY dt
    UNION ALL SELECT 'raw_pedidos_api', dt, count(*) FROM raw_pedidos_api GROUP BY dt
), latest AS (
    SELECT *
    FROM relatorios_carga
    WHERE tabela IN ('raw_clientes', 'raw_produtos', 'raw_itens_pedido', 'raw_pedidos_api')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY tabela, dt, lote_id ORDER BY reported_at DESC, relatorio_id DESC)
), reported AS (
    SELECT tabela, dt, sum(linhas_processadas)::BIGINT AS reported_rows FROM latest GROUP BY ALL
)
SELECT tabela, dt, coalesce(n, 0) AS loaded_rows, reported_rows,
    (loaded_rows = reported_rows) IS TRUE AS passed
FROM loaded
FULL JOIN reported USING (tabela, dt)
