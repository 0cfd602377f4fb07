SELECT produto_id, nome_produto, categoria,
    TRY_CAST(replace(regexp_extract(preco_tabela, '[-+]?\d+([.,]\d+)?'), ',', '.')
        AS DECIMAL(27, 9)) AS preco_tabela,
    CASE WHEN ativo IN ('1', 'S') THEN true WHEN ativo IN ('0', 'N') THEN false END AS ativo
FROM ${newest_products}
