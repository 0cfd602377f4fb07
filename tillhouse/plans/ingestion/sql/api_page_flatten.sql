SELECT request_id, row_pos,
    CASE WHEN json_type(item, 'pedido_id') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'pedido_id' AS BIGINT) END AS pedido_id,
    CASE WHEN json_type(item, 'cliente_id') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'cliente_id' AS BIGINT) END AS cliente_id,
    CASE WHEN json_type(item, 'produto_id') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'produto_id' AS BIGINT) END AS produto_id,
    CASE WHEN json_type(item, 'data_pedido') = 'VARCHAR'
        THEN item ->> 'data_pedido' END AS data_pedido,
    CASE WHEN json_type(item, 'updated_at') = 'VARCHAR'
        THEN item ->> 'updated_at' END AS updated_at,
    CASE WHEN json_type(item, 'status') = 'VARCHAR'
        THEN item ->> 'status' END AS status,
    CASE WHEN json_type(item, 'quantidade') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'quantidade' AS INT) END AS quantidade,
    TRY_CAST(CASE WHEN json_type(item, 'valor_unitario') = 'VARCHAR'
        THEN replace(regexp_extract(item ->> 'valor_unitario', '[-+]?\d+([.,]\d+)?'), ',', '.')
        ELSE item ->> 'valor_unitario' END AS DOUBLE) AS valor_unitario,
    page AS source_page
FROM ${order_objects}
