SELECT produto_id, coalesce(min(categoria), 'Não informado') AS categoria
FROM ${newest_products}
GROUP BY produto_id
