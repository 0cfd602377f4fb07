SELECT tabela, dt, CASE WHEN id IS NULL THEN 'null_key' ELSE 'conflicting_key' END AS reason,
    count(id) AS key_count, sum(n)::BIGINT AS row_count
FROM (
    SELECT 'raw_itens_pedido' AS tabela, dt, item_id AS id, count(*) AS n,
        count(DISTINCT sale) AS variants
    FROM raw_itens_pedido AS sale
    GROUP BY dt, item_id
    UNION ALL
    SELECT 'raw_pedidos_api', dt, pedido_id, count(*), count(DISTINCT sale)
    FROM (SELECT * EXCLUDE (source_page) FROM raw_pedidos_api) AS sale
    GROUP BY dt, pedido_id
)
WHERE id IS NULL OR variants > 1
GROUP BY ALL
