-- Every row of the twelve tables, as JSON.
FROM (
    SELECT 'bronze', 'raw_orders', to_json(t) FROM raw_orders AS t
    UNION ALL SELECT 'bronze', 'raw_order_items', to_json(t) FROM raw_order_items AS t
    UNION ALL SELECT 'bronze', 'raw_delivery_logs', to_json(t) FROM raw_delivery_logs AS t
    UNION ALL SELECT 'bronze', 'raw_customers', to_json(t) FROM raw_customers AS t
    UNION ALL SELECT 'silver', 'orders', to_json(t) FROM {{silver_orders}} AS t
    UNION ALL SELECT 'silver', 'order_items', to_json(t) FROM {{silver_order_items}} AS t
    UNION ALL SELECT 'silver', 'delivery_logs', to_json(t) FROM {{silver_delivery_logs}} AS t
    UNION ALL SELECT 'silver', 'customers', to_json(t) FROM {{silver_customers}} AS t
    UNION ALL SELECT 'gold', 'daily_revenue_by_city', to_json(t) FROM {{daily_revenue_by_city}} AS t
    UNION ALL SELECT 'gold', 'product_return_summary', to_json(t) FROM {{product_return_summary}} AS t
    UNION ALL SELECT 'gold', 'delivery_zone_performance', to_json(t) FROM {{delivery_zone_performance}} AS t
    UNION ALL SELECT 'gold', 'customer_summary', to_json(t) FROM {{customer_summary}} AS t
) AS stored (layer, table_name, content)
