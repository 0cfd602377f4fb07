SELECT coluna, key_id, dt AS first_orphan_dt, line_rows, (
    SELECT min(dt)
    FROM ${master_keys}
    WHERE coluna = orphan.coluna AND key_id = orphan.key_id AND dt > orphan.dt) AS resolved_dt
FROM (
    SELECT coluna, key_id, dt, count(*) AS line_rows
    FROM ${line_keys}
    WHERE is_orphan AND key_id IS NOT NULL
    GROUP BY coluna, key_id, dt
    QUALIFY dt = min(dt) OVER (PARTITION BY coluna, key_id)
) AS orphan
