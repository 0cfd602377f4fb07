WITH products AS (
    SELECT produto_id, min(nome_produto) AS listed_name,
        min(preco_tabela) FILTER (preco_tabela > 0) AS preco_tabela
    FROM ${stg_products}
    WHERE produto_id IS NOT NULL
    GROUP BY produto_id
)
SELECT data_coleta, produto_id, preco_tabela, count(DISTINCT concorrente) AS competitors,
    min(preco) AS min_preco, max(preco) AS max_preco,
    first(concorrente ORDER BY preco, concorrente) AS cheapest_concorrente,
    preco_tabela::DOUBLE / min(preco)::DOUBLE AS price_index
FROM ${stg_competitor_prices}
JOIN products ON regexp_replace(trim(lower(listed_name), ' '), ' +', ' ', 'g')
    = regexp_replace(trim(lower(produto_nome), ' '), ' +', ' ', 'g')
WHERE NOT linha_via_fallback AND preco > 0 AND concorrente IS NOT NULL
GROUP BY data_coleta, produto_id, preco_tabela
