-- The mart of the relations api_fact and line_fact, which the enclosing statement defines.
WITH per_day AS (
    SELECT channel, moment::DATE AS data, count(*) AS n, sum(receita) AS receita,
        (count_if(fk_cliente_valido) * 20000 + n) // (2 * n) / 100 AS customers,
        (count_if(fk_produto_valido) * 20000 + n) // (2 * n) / 100 AS products
    FROM (
        SELECT 'api' AS channel, data_pedido AS moment, receita,
            fk_cliente_valido, fk_produto_valido
        FROM api_fact
        UNION ALL
        SELECT 'itens', data_item, receita, fk_cliente_valido, fk_produto_valido
        FROM line_fact
    )
    GROUP BY channel, data
)
SELECT coalesce(api.data, itens.data) AS data,
    api.n AS pedidos_api_count, api.receita AS receita_api,
    api.customers AS pct_fk_cliente_valida_api, api.products AS pct_fk_produto_valida_api,
    itens.n AS itens_pedido_count, itens.receita AS receita_itens_pedido,
    itens.customers AS pct_fk_cliente_valida_itens, itens.products AS pct_fk_produto_valida_itens
FROM (SELECT * FROM per_day WHERE channel = 'api') AS api
FULL JOIN (SELECT * FROM per_day WHERE channel = 'itens') AS itens ON api.data = itens.data
