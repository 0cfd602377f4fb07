-- The ids that each load of the two master tables holds.
SELECT 'cliente_id' AS coluna, dt, cliente_id AS key_id FROM raw_clientes
UNION
SELECT 'produto_id', dt, produto_id FROM raw_produtos
