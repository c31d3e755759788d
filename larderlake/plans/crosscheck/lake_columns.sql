-- The columns of the twelve tables, with their types as Spark spells them.
SELECT layer, table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
FROM (
    SELECT 'bronze', 'raw_orders', * FROM (DESCRIBE FROM raw_orders)
    UNION ALL SELECT 'bronze', 'raw_order_items', * FROM (DESCRIBE FROM raw_order_items)
    UNION ALL SELECT 'bronze', 'raw_delivery_logs', * FROM (DESCRIBE FROM raw_delivery_logs)
    UNION ALL SELECT 'bronze', 'raw_customers', * FROM (DESCRIBE FROM raw_customers)
    UNION ALL SELECT 'silver', 'orders', * FROM (DESCRIBE FROM {{silver_orders}})
    UNION ALL SELECT 'silver', 'order_items', * FROM (DESCRIBE FROM {{silver_order_items}})
    UNION ALL SELECT 'silver', 'delivery_logs', * FROM (DESCRIBE FROM {{silver_delivery_logs}})
    UNION ALL SELECT 'silver', 'customers', * FROM (DESCRIBE FROM {{silver_customers}})
    UNION ALL SELECT 'gold', 'daily_revenue_by_city', * FROM (DESCRIBE FROM {{daily_revenue_by_city}})
    UNION ALL SELECT 'gold', 'product_return_summary', * FROM (DESCRIBE FROM {{product_return_summary}})
    UNION ALL SELECT 'gold', 'delivery_zone_performance', * FROM (DESCRIBE FROM {{delivery_zone_performance}})
    UNION ALL SELECT 'gold', 'customer_summary', * FROM (DESCRIBE FROM {{customer_summary}})
) AS described (layer, table_name)
