WITH sightings AS (
    SELECT *, dt + INTERVAL 9 HOUR AS valid_from, [nome, email, cidade, estado, segmento] AS tracked
    FROM ${ranked_registrations}
    WHERE place = 1 AND cpf IS NOT NULL
), changes AS (
    SELECT *
    FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cpf ORDER BY dt)
)
SELECT cliente_id, nome, cpf, email, cidade, estado, registered AS data_cadastro, segmento,
    valid_from, lead(valid_from) OVER (PARTITION BY cpf ORDER BY dt) AS valid_to
FROM changes
