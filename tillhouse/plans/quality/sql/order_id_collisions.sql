SELECT count(DISTINCT api.pedido_id) FILTER (item.pedido_id IS NULL) AS api_only,
    count(DISTINCT item.pedido_id) FILTER (api.pedido_id IS NULL) AS lines_only,
    count(DISTINCT api.pedido_id) FILTER (item.pedido_id IS NOT NULL) AS in_both,
    count(DISTINCT api.pedido_id) FILTER (api.cliente_id = item.cliente_id) AS same_customer,
    count(DISTINCT api.pedido_id)
        FILTER (api.cliente_id = item.cliente_id AND api.produto_id = item.produto_id)
        AS same_customer_and_product
FROM ${newest_api_orders} AS api
FULL JOIN ${newest_order_lines} AS item ON api.pedido_id = item.pedido_id
