SELECT dt, 'fk_' || replace(coluna, '_id', '_invalido') AS metrica,
    count(*) FILTER (is_orphan) AS invalid_rows,
    (invalid_rows * 20000 + count(*)) // (2 * count(*)) / 100 AS taxa_pct, taxa_pct > 5 AS warn
FROM ${line_keys}
GROUP BY dt, coluna
