SELECT ['state_segment', 'state', 'segment', 'total'][1 + grouping(estado, segmento)] AS grain,
    estado, segmento, count(*) AS row_count, count(DISTINCT cliente_cpf) AS buyers,
    coalesce(sum(receita), 0) AS receita
FROM (
    SELECT coalesce(estado, '(desconhecido)') AS estado,
        coalesce(segmento, '(desconhecido)') AS segmento, cliente_cpf, receita
    FROM ${fct_order_lines}
    LEFT JOIN ${dim_customer} ON cpf = cliente_cpf
)
GROUP BY CUBE (estado, segmento)
