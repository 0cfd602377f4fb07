SELECT *, coalesce(quantidade, 0) * valor_unitario AS receita
FROM ${stg_order_lines_merge}
