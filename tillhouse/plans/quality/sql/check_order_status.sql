SELECT status, count(*) AS row_count
FROM ${newest_api_orders}
WHERE status NOT IN ('pago', 'pendente', 'cancelado', 'reembolsado')
GROUP BY status
