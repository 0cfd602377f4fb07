-- Every request, with its body as envelope if it is a good page.
SELECT *,
    CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
        THEN TRY_CAST(body AS JSON) END AS envelope,
    (http_status IN (429, 500, 502, 503, 504)) IS TRUE AS is_error
FROM api_respostas
