-- Both foreign keys of every order line, and whether the master load of its day lacked them.
WITH masters AS ${master_keys}
SELECT used.*, masters.key_id IS NULL AS is_orphan
FROM (
    SELECT 'cliente_id' AS coluna, dt, cliente_id AS key_id FROM raw_itens_pedido
    UNION ALL
    SELECT 'produto_id', dt, produto_id FROM raw_itens_pedido
) AS used
ASOF LEFT JOIN (SELECT DISTINCT coluna, dt FROM masters) AS in_force
    ON used.coluna = in_force.coluna AND used.dt >= in_force.dt
LEFT JOIN masters
    ON masters.coluna = used.coluna AND masters.dt = in_force.dt AND masters.key_id = used.key_id
