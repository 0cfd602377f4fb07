WITH accepted AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM ${typed_order_lines} WHERE item_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY dt, item_id) = 1
), merged AS (
    SELECT * FROM accepted QUALIFY dt = max(dt) OVER (PARTITION BY item_id)
), in_force AS (
    SELECT dt,
        (SELECT max(dt) FROM raw_clientes WHERE raw_clientes.dt <= loads.dt) AS customer_dt,
        (SELECT max(dt) FROM raw_produtos WHERE raw_produtos.dt <= loads.dt) AS product_dt
    FROM (SELECT DISTINCT dt FROM raw_itens_pedido) AS loads
)
SELECT item_id, pedido_id, merged.cliente_id, merged.produto_id, sold_at AS data_item, quantidade,
    price AS valor_unitario, person.cpf AS cliente_cpf,
    person.cliente_id IS NOT NULL AS fk_cliente_valido,
    product.produto_id IS NOT NULL AS fk_produto_valido,
    quantidade IS NOT NULL AS quantidade_valida
FROM merged
JOIN in_force USING (dt)
LEFT JOIN ${people_by_id} AS person
    ON person.dt = customer_dt AND person.cliente_id = merged.cliente_id
LEFT JOIN (SELECT DISTINCT dt, produto_id FROM raw_produtos) AS product
    ON product.dt = product_dt AND product.produto_id = merged.produto_id
