SELECT dt AS data_coleta, produto_nome, categoria,
    CASE WHEN abs(preco) < 1e18 THEN preco::VARCHAR::DECIMAL(27, 9) END AS preco,
    concorrente, disponibilidade, parser_strategy = 'fallback' AS linha_via_fallback
FROM raw_precos_concorrentes
