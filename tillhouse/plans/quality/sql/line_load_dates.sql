-- The date of each order-line load, with that of the load before it.
SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt
FROM raw_itens_pedido
GROUP BY dt
