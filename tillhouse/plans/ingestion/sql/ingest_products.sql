SELECT * FROM raw_produtos
