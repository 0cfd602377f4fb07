SELECT dt, url, fetch_id, http_status, attempts, ok
FROM (
    SELECT *, (http_status = 200 AND html IS NOT NULL) IS TRUE AS ok,
        row_number() OVER (PARTITION BY dt, url ORDER BY fetched_at, fetch_id) AS attempts
    FROM paginas_precos
)
WHERE attempts <= 3
WINDOW same_page AS (PARTITION BY dt, url)
QUALIFY attempts = coalesce(min(attempts) FILTER (ok) OVER same_page, max(attempts) OVER same_page)
