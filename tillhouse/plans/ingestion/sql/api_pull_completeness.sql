WITH good AS (SELECT * FROM ${api_page_outcomes} WHERE ok), announced AS (
    SELECT good.dt, good.pull_id,
        CASE WHEN json_type(envelope, 'total_pages') LIKE '%BIGINT'
            THEN TRY_CAST(envelope ->> 'total_pages' AS BIGINT) END AS total_pages,
        CASE WHEN json_type(envelope, 'total_records') LIKE '%BIGINT'
            THEN TRY_CAST(envelope ->> 'total_records' AS BIGINT) END AS total_records
    FROM good
    JOIN ${examined_requests} USING (request_id)
    WHERE good.page = 1
)
SELECT dt, pull_id, total_pages, total_records,
    CASE WHEN total_pages < 0 THEN 0
        ELSE total_pages - count(DISTINCT page) FILTER (page BETWEEN 1 AND total_pages)
        END AS missing_pages,
    count(row_pos) AS received_records, count(DISTINCT pedido_id) AS distinct_orders,
    (missing_pages = 0 AND received_records = total_records) IS TRUE AS is_complete
FROM announced
JOIN good USING (dt, pull_id)
LEFT JOIN ${api_page_flatten} USING (request_id)
GROUP BY dt, pull_id, total_pages, total_records
