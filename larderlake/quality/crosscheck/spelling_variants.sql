WITH cells (table_name, column_name, spelling) AS (
    SELECT 'raw_orders', 'city', city FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'payment_mode', payment_mode FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'status', status FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'category', category FROM raw_order_items
    UNION ALL SELECT 'raw_delivery_logs', 'zone', zone FROM raw_delivery_logs
    UNION ALL SELECT 'raw_delivery_logs', 'status', status FROM raw_delivery_logs
    UNION ALL SELECT 'raw_customers', 'city', city FROM raw_customers
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(row_count) OVER alike AS usual_row_count
FROM (SELECT *, count(*) AS row_count FROM cells GROUP BY ALL)
WINDOW alike AS (
    PARTITION BY table_name, column_name, lower(nfc_normalize(trim(spelling, ' ')))
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
