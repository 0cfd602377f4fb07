SELECT * EXCLUDE (dt)
FROM raw_clientes
WHERE dt = (SELECT max(dt) FROM raw_clientes)
