WITH api_fact AS ${fct_api_orders}, line_fact AS ${fct_order_lines}
SELECT * FROM ${channels_by_day}
