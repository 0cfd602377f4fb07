-- Each table gets one row that is not real, so that an empty table still lists its columns.
WITH cells AS (
    SELECT 'raw_clientes' AS tabela, *
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS is_real FROM ${newest_customers}
        UNION ALL BY NAME SELECT NULL AS is_real)
    UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(* EXCLUDE (is_real))))
    UNION ALL
    SELECT 'raw_produtos' AS tabela, *
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS is_real FROM ${newest_products}
        UNION ALL BY NAME SELECT NULL AS is_real)
    UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(* EXCLUDE (is_real))))
    UNION ALL
    SELECT 'raw_itens_pedido' AS tabela, *
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS is_real FROM ${newest_order_lines}
        UNION ALL BY NAME SELECT NULL AS is_real)
    UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(* EXCLUDE (is_real))))
    UNION ALL
    SELECT 'raw_pedidos_api' AS tabela, *
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS is_real FROM ${newest_api_orders}
        UNION ALL BY NAME SELECT NULL AS is_real)
    UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(* EXCLUDE (is_real))))
), kinds AS (
    SELECT *, regexp_matches(coluna, '_id$|quantidade|valor_unitario|source_page') AS is_number,
        CASE WHEN is_number THEN cell::DOUBLE END AS num,
        CASE WHEN NOT is_number THEN cell END AS txt
    FROM cells
)
SELECT tabela, coluna, count(is_real) AS row_count, count(is_real) - count(cell) AS null_count,
    count(DISTINCT CASE WHEN num = 0 THEN '0' ELSE cell END) AS distinct_count,
    min(txt) AS min_text, max(txt) AS max_text,
    min(num) FILTER (isfinite(num)) AS min_number, max(num) FILTER (isfinite(num)) AS max_number,
    count(*) FILTER (txt = '' OR num <= 0) AS suspect_count
FROM kinds
GROUP BY tabela, coluna
