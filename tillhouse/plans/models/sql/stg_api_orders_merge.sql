WITH accepted AS (
    SELECT *
    FROM (SELECT DISTINCT * EXCLUDE (source_page) FROM ${typed_api_orders})
    WHERE pedido_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY dt, pedido_id) = 1
)
SELECT pedido_id, cliente_id, produto_id, placed_at AS data_pedido, changed_at AS updated_at,
    status, quantidade, price AS valor_unitario
FROM accepted
QUALIFY dt = max(dt) OVER (PARTITION BY pedido_id)
