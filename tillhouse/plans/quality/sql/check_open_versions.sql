SELECT cpf, count(*) AS versions, count(*) - count(valid_to) AS open_versions
FROM historico_clientes
WHERE cpf IS NOT NULL
GROUP BY cpf
HAVING open_versions <> 1
