SELECT *, lag(data_coleta) OVER by_day AS previous_date, lag(preco) OVER by_day AS previous_preco,
    preco::DOUBLE / previous_preco::DOUBLE AS change_ratio
FROM (
    SELECT produto_nome, concorrente, data_coleta, min(preco) AS preco
    FROM ${stg_competitor_prices}
    WHERE NOT linha_via_fallback AND preco > 0
        AND produto_nome IS NOT NULL AND concorrente IS NOT NULL
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY produto_nome, concorrente ORDER BY data_coleta)
QUALIFY preco <> previous_preco
