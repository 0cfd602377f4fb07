SELECT * EXCLUDE (dt)
FROM raw_pedidos_api
WHERE dt = (SELECT max(dt) FROM raw_pedidos_api)
