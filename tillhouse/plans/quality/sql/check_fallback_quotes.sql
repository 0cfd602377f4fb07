SELECT dt, count(*) AS quotes,
    count(*) FILTER (parser_strategy = 'fallback') AS linhas_via_fallback,
    linhas_via_fallback = 0 AS passed, dt = max(dt) OVER () AS is_newest
FROM raw_precos_concorrentes
GROUP BY dt
