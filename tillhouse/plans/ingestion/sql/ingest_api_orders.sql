SELECT orders.* EXCLUDE (request_id, row_pos), dt
FROM ${api_page_flatten} AS orders
JOIN ${api_page_outcomes} USING (request_id)
JOIN ${api_circuit_breaker} USING (dt, pull_id)
WHERE ok AND NOT aborted
