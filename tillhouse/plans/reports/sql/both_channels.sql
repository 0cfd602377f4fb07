-- The two facts one below the other.
SELECT 'api' AS channel, data_pedido::DATE AS data, cliente_cpf, produto_id, quantidade, receita
FROM ${fct_api_orders}
UNION ALL
SELECT 'itens', data_item::DATE, cliente_cpf, produto_id, quantidade, receita
FROM ${fct_order_lines}
