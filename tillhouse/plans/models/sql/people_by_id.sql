-- Per load and customer id, its cpf if it has exactly one.
SELECT dt, cliente_id, CASE WHEN count(DISTINCT cpf) = 1 THEN min(cpf) END AS cpf
FROM raw_clientes
GROUP BY dt, cliente_id
