WITH members AS (
    SELECT dt, item, orders, unnest(list_distinct(json_keys(item))) AS member_name
    FROM (SELECT *, count(*) OVER (PARTITION BY dt) AS orders FROM ${order_objects})
)
SELECT dt, member_name,
    CASE json_type(item, '/' || replace(replace(member_name, '~', '~0'), '/', '~1'))
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_kind,
    count(*) AS order_count, count(*) / min(orders) AS share
FROM members
GROUP BY dt, member_name, json_kind
