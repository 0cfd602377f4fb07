-- The requests for each page up to and including the deciding one.
SELECT *
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY dt, pull_id, page ORDER BY started_at, request_id) AS attempt
    FROM ${examined_requests}
)
WHERE attempt <= 6
QUALIFY attempt <= coalesce(
    min(attempt) FILTER (http_status IS NOT NULL AND NOT is_error)
        OVER (PARTITION BY dt, pull_id, page), 6)
