SELECT count(*) AS linhas,
    coalesce(sum(receita_api), 0) AS receita_api_total,
    coalesce(sum(receita_itens_pedido), 0) AS receita_itens_pedido_total,
    min(data) AS data_min, max(data) AS data_max
FROM ${daily_revenue_mart}
