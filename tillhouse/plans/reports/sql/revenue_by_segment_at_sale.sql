SELECT date_trunc('month', data_item)::DATE AS month_start,
    CASE WHEN valid_from IS NULL THEN '(desconhecido)' ELSE coalesce(segmento, 'Não informado') END
        AS segmento,
    count(*) AS row_count, coalesce(sum(receita), 0) AS receita
FROM (
    SELECT *
    FROM (SELECT *, row_number() OVER () AS line FROM ${fct_order_lines})
    LEFT JOIN historico_clientes ON cpf = cliente_cpf AND valid_from <= data_item
        AND coalesce(valid_to, TIMESTAMP 'infinity') > data_item
    WHERE data_item IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY line ORDER BY valid_from DESC, segmento NULLS LAST)
)
GROUP BY ALL
