SELECT * REPLACE (coalesce(categoria, 'Não informado') AS categoria),
    CASE ativo WHEN true THEN 'Ativo' WHEN false THEN 'Inativo' ELSE 'Não informado' END
        AS status_ativo
FROM ${stg_products}
