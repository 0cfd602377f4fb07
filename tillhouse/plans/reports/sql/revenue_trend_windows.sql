WITH sold AS (
    SELECT channel, data, sum(receita) AS amount
    FROM ${both_channels}
    WHERE data IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT channel, data, coalesce(amount, 0) AS receita
    FROM (
        SELECT channel, unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data
        FROM sold
        GROUP BY channel
    )
    LEFT JOIN sold USING (channel, data)
)
SELECT channel, data, receita,
    sum(receita) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING) AS receita_7d,
    sum(receita) OVER (PARTITION BY channel, date_trunc('month', data) ORDER BY data)
        AS receita_mtd,
    lag(receita, 7) OVER by_day AS receita_week_before
FROM series
WINDOW by_day AS (PARTITION BY channel ORDER BY data)
