SELECT pedido_id, person.cpf AS cliente_cpf, produto_id, placed_at AS data_pedido,
    changed_at AS updated_at, status, quantidade, price AS valor_unitario, receita,
    person.cliente_id IS NOT NULL AS fk_cliente_valido,
    (produto_id IN (SELECT produto_id FROM ${newest_products})) IS TRUE AS fk_produto_valido,
    quantidade IS NOT NULL AS quantidade_valida
FROM ${typed_api_orders} AS sale
LEFT JOIN (SELECT * FROM ${people_by_id} WHERE dt = (SELECT max(dt) FROM raw_clientes)) AS person
    ON person.cliente_id = sale.cliente_id
WHERE sale.dt = (SELECT max(dt) FROM raw_pedidos_api)
