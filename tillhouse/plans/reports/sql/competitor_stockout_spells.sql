WITH days AS (
    SELECT produto_nome, concorrente, dt,
        bool_and(trim(lower(disponibilidade), ' ') = 'esgotado') AS sold_out
    FROM raw_precos_concorrentes
    WHERE parser_strategy <> 'fallback' AND produto_nome IS NOT NULL
        AND concorrente IS NOT NULL AND disponibilidade IS NOT NULL
    GROUP BY ALL
)
SELECT produto_nome, concorrente, min(dt) AS first_date, max(dt) AS last_date,
    count(*) AS observed_days, restocked_date
FROM (
    SELECT *, min(dt) FILTER (NOT sold_out)
        OVER (PARTITION BY produto_nome, concorrente ORDER BY dt DESC) AS restocked_date
    FROM days
)
WHERE sold_out
GROUP BY produto_nome, concorrente, restocked_date
