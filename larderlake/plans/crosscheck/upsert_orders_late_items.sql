WITH stored AS (
    WITH raw_orders AS (SELECT * FROM main.raw_orders WHERE _ingested_date < DATE '2024-03-01'),
    raw_order_items AS (SELECT * FROM main.raw_order_items WHERE _ingested_date < DATE '2024-03-01')
    SELECT * FROM {{silver_orders}}
)
SELECT o.*, s.order_total AS previous_total
FROM {{silver_orders}} AS o LEFT JOIN stored AS s ON s.order_id IS NOT DISTINCT FROM o.order_id
