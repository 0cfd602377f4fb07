SELECT * FROM raw_clientes
