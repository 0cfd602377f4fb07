SELECT cpf, cliente_id, nome, email, cidade, coalesce(estado, 'Não informado') AS estado,
    data_cadastro, coalesce(segmento, 'Não informado') AS segmento
FROM ${customer_history_backfill}
WHERE valid_to IS NULL
