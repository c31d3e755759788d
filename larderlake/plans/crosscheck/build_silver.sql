SELECT table_name, bronze_rows, row_count, coalesce(total, 0)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT 'customers', (SELECT count(*) FROM raw_customers), count(*), sum(loyalty_points::DECIMAL(28, 2))
    FROM {{silver_customers}}
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM raw_order_items), count(*), sum(net_price)
    FROM {{silver_order_items}}
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM raw_orders), count(*), sum(order_total)
    FROM {{silver_orders}}
    UNION ALL
    SELECT 'delivery_logs', (SELECT count(*) FROM raw_delivery_logs), count(*),
           sum(delivery_duration_mins::DECIMAL(28, 2))
    FROM {{silver_delivery_logs}}
) AS figures (table_name, bronze_rows, row_count, total)
