SELECT *
FROM raw_itens_pedido
WHERE dt = (SELECT max(dt) FROM raw_itens_pedido)
