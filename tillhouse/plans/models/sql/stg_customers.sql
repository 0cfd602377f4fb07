SELECT cliente_id, nome, cpf, email, cidade, estado, registered AS data_cadastro, segmento
FROM ${ranked_registrations}
WHERE place = 1 AND dt = (SELECT max(dt) FROM raw_clientes)
