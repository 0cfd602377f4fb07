WITH pulled AS MATERIALIZED ${ingest_api_orders}, order_loads AS MATERIALIZED (
    SELECT * FROM pulled
    UNION ALL
    SELECT * FROM raw_pedidos_api WHERE dt NOT IN (SELECT dt FROM pulled)
), api_fact AS (
    WITH raw_pedidos_api AS (SELECT * FROM order_loads)
    SELECT * FROM ${merged_order_fact}
), line_fact AS ${merged_line_fact}
SELECT * FROM ${channels_by_day}
