WITH ranked AS (SELECT * FROM ${ranked_registrations} WHERE dt = (SELECT max(dt) FROM raw_clientes))
SELECT person.cpf, registrations, distinct_ids, winner.cliente_id AS kept_cliente_id,
    winner.completude,
    CASE WHEN rival.completude < winner.completude THEN 'completeness'
        WHEN rival.data_cadastro IS DISTINCT FROM winner.data_cadastro THEN 'recency'
        ELSE 'tie' END AS decided_by
FROM (
    SELECT cpf, count(*) AS registrations, count(DISTINCT cliente_id) AS distinct_ids
    FROM ranked
    GROUP BY cpf
) AS person
JOIN ranked AS winner ON winner.cpf IS NOT DISTINCT FROM person.cpf AND winner.place = 1
JOIN ranked AS rival ON rival.cpf IS NOT DISTINCT FROM person.cpf AND rival.place = 2
