-- One row per JSON object in the data array of a good page.
SELECT *
FROM (
    SELECT request_id, page, dt, unnest(elements) AS item,
        generate_subscripts(elements, 1)::INT AS row_pos
    FROM (SELECT *, json_extract(envelope, '$.data[*]') AS elements FROM ${examined_requests})
)
WHERE json_type(item) = 'OBJECT'
