WITH versions AS (
    SELECT cpf, valid_from, coalesce(valid_to, TIMESTAMP '9999-12-31') AS valid_to
    FROM historico_clientes
)
SELECT a.cpf, a.valid_from AS versao_a_inicio, a.valid_to AS versao_a_fim,
    b.valid_from AS versao_b_inicio, b.valid_to AS versao_b_fim
FROM versions AS a
JOIN versions AS b ON a.cpf = b.cpf AND a.valid_from < b.valid_from AND a.valid_to > b.valid_from
