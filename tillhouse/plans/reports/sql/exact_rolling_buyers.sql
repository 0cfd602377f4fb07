-- The true figures that approx_rolling_buyers estimates.
WITH sales AS (
    SELECT data_item::DATE AS data, cliente_cpf
    FROM ${fct_order_lines}
    WHERE data_item IS NOT NULL AND cliente_cpf IS NOT NULL
)
SELECT days.data, row_count, count(DISTINCT cliente_cpf) AS buyers_30d
FROM (SELECT data, count(*) AS row_count FROM sales GROUP BY data) AS days
JOIN sales ON sales.data BETWEEN days.data - 29 AND days.data
GROUP BY ALL
