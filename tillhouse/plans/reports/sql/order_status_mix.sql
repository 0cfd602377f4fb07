SELECT data_pedido::DATE AS data,
    CASE WHEN status IN ('pago', 'pendente', 'cancelado', 'reembolsado')
        THEN status ELSE 'outro' END AS status_group,
    count(*) AS row_count, coalesce(sum(receita), 0) AS receita,
    avg((epoch_us(updated_at) - epoch_us(data_pedido)) / 3.6e9) FILTER (updated_at >= data_pedido)
        AS mean_update_hours
FROM ${fct_api_orders}
GROUP BY ALL
