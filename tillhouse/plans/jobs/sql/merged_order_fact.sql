SELECT *, coalesce(quantidade, 0) * valor_unitario AS receita,
    (cliente_id IN (SELECT cliente_id FROM ${newest_customers})) IS TRUE AS fk_cliente_valido,
    (produto_id IN (SELECT produto_id FROM ${newest_products})) IS TRUE AS fk_produto_valido
FROM ${stg_api_orders_merge}
