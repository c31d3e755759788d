WITH stored AS (
    WITH raw_orders AS (SELECT * FROM main.raw_orders WHERE _ingested_date < DATE '2024-03-18'),
    raw_order_items AS (SELECT * FROM main.raw_order_items WHERE _ingested_date < DATE '2024-03-18')
    SELECT * FROM {{daily_revenue_by_city}}
)
SELECT coalesce(n.order_date, s.order_date) AS order_date, coalesce(n.city, s.city) AS city,
       n.total_revenue, n.total_orders, n.avg_basket_size,
       CASE WHEN s.total_orders IS NULL THEN 'added'
            WHEN n.total_orders IS NULL THEN 'removed'
            WHEN n.total_revenue IS DISTINCT FROM s.total_revenue OR n.total_orders <> s.total_orders THEN 'changed'
            ELSE 'same' END AS change_type
FROM {{daily_revenue_by_city}} AS n
FULL JOIN stored AS s ON s.order_date IS NOT DISTINCT FROM n.order_date AND s.city IS NOT DISTINCT FROM n.city
