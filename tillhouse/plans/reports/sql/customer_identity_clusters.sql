WITH RECURSIVE clues AS (
    SELECT cliente_id, 'cpf' AS kind, regexp_replace(cpf, '[^0-9]', '', 'g') AS clue
    FROM raw_clientes
    WHERE regexp_matches(cpf, '[1-9]')
    UNION
    SELECT cliente_id, 'email', lower(trim(email, ' '))
    FROM raw_clientes
    WHERE lower(trim(email, ' ')) NOT IN ('', 'sem.email@balcao.example')
), spokes AS (
    SELECT cliente_id, min(cliente_id) OVER (PARTITION BY kind, clue) AS hub
    FROM clues
    WHERE cliente_id IS NOT NULL
), links (near, far) AS (
    SELECT cliente_id, hub FROM spokes UNION ALL SELECT hub, cliente_id FROM spokes
), reached (cliente_id, origin) AS (
    SELECT cliente_id, cliente_id FROM raw_clientes WHERE cliente_id IS NOT NULL
    UNION
    SELECT far, origin FROM reached JOIN links ON near = cliente_id WHERE origin < far
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT cliente_id, min(origin) AS cluster_id FROM reached GROUP BY cliente_id)
