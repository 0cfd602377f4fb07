SELECT cliente_id, cpf_count,
    (SELECT count(*) FROM ${newest_order_lines} WHERE cliente_id = shared.cliente_id) AS line_rows,
    (SELECT count(*) FROM ${newest_api_orders} WHERE cliente_id = shared.cliente_id) AS api_rows
FROM (
    SELECT cliente_id, count(DISTINCT cpf) AS cpf_count FROM ${newest_customers} GROUP BY cliente_id
) AS shared
WHERE cliente_id IS NOT NULL AND cpf_count > 1
