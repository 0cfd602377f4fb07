WITH api_fact AS ${merged_order_fact}, line_fact AS ${merged_line_fact}
SELECT 'fct_order_lines' AS model, count(*) AS row_count, coalesce(sum(receita), 0) AS receita
FROM line_fact
UNION ALL
SELECT 'fct_api_orders', count(*), coalesce(sum(receita), 0) FROM api_fact
UNION ALL
SELECT 'daily_revenue_mart', count(*),
    coalesce(sum(receita_api), 0) + coalesce(sum(receita_itens_pedido), 0)
FROM ${channels_by_day}
UNION ALL
SELECT 'customer_history', count(*), NULL FROM ${customer_history_backfill}
UNION ALL
SELECT 'dim_customer', count(*), NULL FROM ${dim_customer}
UNION ALL
SELECT 'dim_product', count(*), NULL FROM ${dim_product}
