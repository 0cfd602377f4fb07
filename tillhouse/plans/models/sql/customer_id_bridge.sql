SELECT DISTINCT cliente_id, cpf
FROM ${newest_customers}
