SELECT pedido_id, orders.produto_id, data, valor_unitario, data_coleta, min_preco,
    (valor_unitario - min_preco)::DECIMAL(38, 9) AS price_gap
FROM (SELECT *, data_pedido::DATE AS data FROM ${fct_api_orders}) AS orders
ASOF LEFT JOIN ${price_competitiveness_mart} AS prices
    ON orders.produto_id = prices.produto_id AND data >= data_coleta
