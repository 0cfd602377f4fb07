SELECT *
FROM (
    SELECT loads.dt, sold_at::DATE AS data, previous_dt,
        count(*) FILTER (sale.dt = previous_dt) AS rows_before,
        count(*) FILTER (sale.dt = loads.dt) AS rows_after,
        coalesce(sum(receita) FILTER (sale.dt = previous_dt), 0) AS receita_before,
        coalesce(sum(receita) FILTER (sale.dt = loads.dt), 0) AS receita_after
    FROM ${line_load_dates} AS loads
    JOIN ${typed_order_lines} AS sale ON sale.dt IN (loads.dt, previous_dt)
    GROUP BY ALL
)
WHERE data < previous_dt AND (rows_before <> rows_after OR receita_before <> receita_after)
