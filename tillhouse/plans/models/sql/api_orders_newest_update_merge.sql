SELECT pedido_id, cliente_id, produto_id, placed_at AS data_pedido, changed_at AS updated_at,
    status, quantidade, price AS valor_unitario, dt
FROM ${typed_api_orders}
WHERE pedido_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY pedido_id
    ORDER BY changed_at DESC NULLS LAST, dt DESC, status NULLS LAST, cliente_id NULLS LAST,
        produto_id NULLS LAST, placed_at NULLS LAST, quantidade NULLS LAST, price NULLS LAST)
