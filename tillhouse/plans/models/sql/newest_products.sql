SELECT * EXCLUDE (dt)
FROM raw_produtos
WHERE dt = (SELECT max(dt) FROM raw_produtos)
