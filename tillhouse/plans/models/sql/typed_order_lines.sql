-- All loads, with each typed value beside its raw one.
SELECT *,
    CASE WHEN data_item NOT LIKE '0000%' AND regexp_full_match(data_item,
            '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,6})?)?')
        THEN TRY_CAST(data_item AS TIMESTAMP) END AS sold_at,
    CASE WHEN abs(valor_unitario) < 1e18 THEN valor_unitario::VARCHAR::DECIMAL(27, 9) END AS price,
    (coalesce(quantidade, 0) * price)::DECIMAL(38, 9) AS receita
FROM raw_itens_pedido
