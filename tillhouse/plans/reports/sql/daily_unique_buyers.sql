SELECT channel, data, count(DISTINCT cliente_cpf) AS buyers,
    count(DISTINCT cliente_cpf) FILTER (data = first_day) AS new_buyers,
    count(*) - count(cliente_cpf) AS unidentified_rows
FROM (
    SELECT *, min(data) OVER (PARTITION BY channel, cliente_cpf) AS first_day FROM ${both_channels}
)
WHERE data IS NOT NULL
GROUP BY channel, data
