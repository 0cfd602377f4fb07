-- The distinct rows of each load, numbered from each person's best.
SELECT *, row_number() OVER (
    PARTITION BY dt, cpf
    ORDER BY completude DESC, data_cadastro DESC NULLS LAST, cliente_id NULLS LAST,
        nome NULLS LAST, email NULLS LAST, cidade NULLS LAST, estado NULLS LAST,
        segmento NULLS LAST) AS place
FROM (
    SELECT DISTINCT *,
        list_count([nome, email, cidade, estado, data_cadastro, segmento])::INT AS completude,
        CASE WHEN regexp_full_match(data_cadastro, '\d{4}-\d\d?-\d\d?')
            AND data_cadastro NOT LIKE '0000%'
            THEN TRY_CAST(data_cadastro AS DATE) END AS registered
    FROM raw_clientes
)
