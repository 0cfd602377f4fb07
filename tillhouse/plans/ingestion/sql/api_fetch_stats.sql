WITH waits AS (
    SELECT dt, pull_id, sum(CASE WHEN http_status = 429
        THEN coalesce(nullif(retry_after, 0), 10) ELSE 0 END)::BIGINT AS cooldown_seconds
    FROM ${counted_requests}
    GROUP BY dt, pull_id
)
SELECT dt, pull_id, count(*) AS pages, count(*) FILTER (NOT ok) AS failed_pages,
    sum(attempts)::BIGINT AS attempts, sum(retryable_errors)::BIGINT AS retryable_errors,
    sum(retryable_errors) / sum(attempts) AS error_rate, cooldown_seconds
FROM ${api_page_outcomes}
JOIN waits USING (dt, pull_id)
GROUP BY dt, pull_id, cooldown_seconds
