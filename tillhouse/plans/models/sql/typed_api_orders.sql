-- All loads, with each typed value beside its raw one.
WITH instants AS (
    SELECT written,
        TRY_CAST(regexp_replace(written, '(Z|[-+]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(
            CASE WHEN regexp_matches(written, '[-+]\d\d:\d\d$')
                THEN (written[-6] || '1')::INT * (written[-5:-4]::INT * 60 + written[-2:]::INT)
                ELSE 0 END) AS instant
    FROM (
        SELECT data_pedido AS written FROM raw_pedidos_api
        UNION
        SELECT updated_at FROM raw_pedidos_api
    )
    WHERE written NOT LIKE '0000%' AND regexp_full_match(written,
        '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,6})?'
        || '(Z|[-+]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
)
SELECT orders.*,
    CASE WHEN regexp_full_match(data_pedido, '\d\d?/\d\d?/\d{4}') AND data_pedido NOT LIKE '%0000'
        THEN try_strptime(data_pedido, '%d/%m/%Y') ELSE placed.instant END AS placed_at,
    changed.instant AS changed_at,
    CASE WHEN abs(valor_unitario) < 1e18 THEN valor_unitario::VARCHAR::DECIMAL(27, 9) END AS price,
    (coalesce(quantidade, 0) * price)::DECIMAL(38, 9) AS receita
FROM raw_pedidos_api AS orders
LEFT JOIN instants AS placed ON placed.written = data_pedido
LEFT JOIN instants AS changed ON changed.written = updated_at
