-- What load_fingerprints concludes, found by comparing the rows themselves.
WITH days AS (
    SELECT dt, sold_at::DATE AS data, count(*) AS row_count, list_sort(list(
        (item_id, pedido_id, cliente_id, produto_id, data_item, quantidade, valor_unitario)
    )) AS held
    FROM ${typed_order_lines}
    GROUP BY dt, data
)
SELECT days.dt, days.data, days.row_count,
    CASE WHEN previous_dt IS NOT NULL THEN days.held IS NOT DISTINCT FROM earlier.held END
        AS unchanged
FROM days
JOIN ${line_load_dates} USING (dt)
LEFT JOIN days AS earlier
    ON earlier.dt = previous_dt AND earlier.data IS NOT DISTINCT FROM days.data
