SELECT dt, pull_id, page, request_id, http_status, finished_at, attempt AS attempts,
    count(*) FILTER (is_error) OVER same_page AS retryable_errors, envelope IS NOT NULL AS ok
FROM ${counted_requests}
WINDOW same_page AS (PARTITION BY dt, pull_id, page)
QUALIFY attempt = max(attempt) OVER same_page
