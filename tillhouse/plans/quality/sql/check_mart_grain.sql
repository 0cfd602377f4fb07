SELECT data, count(*) AS linhas
FROM ${daily_revenue_mart}
GROUP BY data
HAVING count(*) > 1
