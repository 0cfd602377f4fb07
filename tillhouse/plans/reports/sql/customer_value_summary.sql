SELECT *, rank() OVER (ORDER BY receita DESC) AS revenue_rank
FROM (
    SELECT cliente_cpf, count(DISTINCT pedido_id) AS order_count, count(*) AS row_count,
        coalesce(sum(receita), 0) AS receita, min(data_item)::DATE AS first_date,
        max(data_item)::DATE AS last_date,
        ((SELECT max(dt) FROM raw_itens_pedido) - max(data_item)::DATE)::INT AS idle_days
    FROM ${fct_order_lines}
    WHERE cliente_cpf IS NOT NULL
    GROUP BY cliente_cpf
)
