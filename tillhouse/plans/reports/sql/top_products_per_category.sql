SELECT categoria,
    row_number() OVER (PARTITION BY categoria ORDER BY receita DESC, produto_id)::INT AS ranking,
    produto_id, receita,
    receita::DOUBLE / nullif(sum(receita) OVER (PARTITION BY categoria), 0)::DOUBLE AS revenue_share
FROM (SELECT produto_id, coalesce(sum(receita), 0) AS receita FROM ${fct_order_lines} GROUP BY ALL)
JOIN ${product_categories} USING (produto_id)
QUALIFY ranking <= 10
