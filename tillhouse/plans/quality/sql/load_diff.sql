WITH newer AS ${newest_order_lines}, older AS (
    SELECT * EXCLUDE (dt)
    FROM raw_itens_pedido
    WHERE dt = (SELECT max(previous_dt) FROM ${line_load_dates})
)
SELECT *, count(*) AS copies
FROM (
    SELECT *, 'added' AS side FROM (SELECT * FROM newer EXCEPT ALL SELECT * FROM older)
    UNION ALL
    SELECT *, 'removed' FROM (SELECT * FROM older EXCEPT ALL SELECT * FROM newer)
)
GROUP BY ALL
