-- The stored history after the newest customers. Ids of new versions are free, so null here.
WITH incoming AS (
    SELECT *, (SELECT max(dt) FROM raw_clientes) + INTERVAL 9 HOUR AS run_time
    FROM ${stg_customers}
    WHERE cpf IS NOT NULL
), kept AS (
    SELECT h.* REPLACE (coalesce(h.valid_to, CASE
        WHEN [h.nome, h.email, h.cidade, h.estado, h.segmento]
            IS DISTINCT FROM [i.nome, i.email, i.cidade, i.estado, i.segmento]
        THEN run_time END) AS valid_to)
    FROM historico_clientes AS h
    LEFT JOIN incoming AS i ON i.cpf = h.cpf
)
SELECT * FROM kept
UNION ALL
SELECT NULL, *, NULL
FROM incoming
WHERE NOT EXISTS (SELECT 1 FROM kept WHERE kept.cpf = incoming.cpf AND valid_to IS NULL)
