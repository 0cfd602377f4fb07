SELECT channel, date_trunc('month', data)::DATE AS month_start,
    coalesce(categoria, '(desconhecido)') AS categoria, count(*) AS row_count,
    coalesce(sum(quantidade), 0)::BIGINT AS units, coalesce(sum(receita), 0) AS receita
FROM ${both_channels}
LEFT JOIN ${product_categories} USING (produto_id)
GROUP BY ALL
