WITH cells AS (
    SELECT 'raw_orders' AS table_name, column_name, text, NULL::DOUBLE AS number
    FROM raw_orders UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (order_id, customer_id, order_date, city, payment_mode, status))
    UNION ALL SELECT 'raw_order_items', column_name, text, NULL
    FROM raw_order_items UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (item_id, order_id, product_id, product_name, category))
    UNION ALL SELECT 'raw_delivery_logs', column_name, text, NULL
    FROM raw_delivery_logs UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (delivery_id, order_id, rider_id, pickup_time, delivery_time, zone, status))
    UNION ALL SELECT 'raw_customers', column_name, text, NULL
    FROM raw_customers UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (customer_id, name, email, phone, city, registered_on))
    UNION ALL SELECT 'raw_order_items', 'qty', NULL, qty FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'unit_price', NULL, unit_price FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'discount_pct', NULL, discount_pct FROM raw_order_items
    UNION ALL SELECT 'raw_delivery_logs', 'distance_km', NULL, distance_km FROM raw_delivery_logs
    UNION ALL SELECT 'raw_customers', 'loyalty_points', NULL, loyalty_points FROM raw_customers
),
declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('raw_orders', 'raw_order_items', 'raw_delivery_logs', 'raw_customers')
      AND NOT starts_with(column_name, '_')
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(text) - count(number) AS null_count,
       count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(text, ' ') = '') END AS blank_count,
       max(length(text))::INTEGER AS max_length,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
