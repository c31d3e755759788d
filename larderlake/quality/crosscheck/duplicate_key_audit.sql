WITH contents (table_name, key, content, load) AS (
    SELECT 'raw_orders', order_id, json_array(customer_id, order_date, city, payment_mode, status),
           _ingested_date || _source_file
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', item_id,
           json_array(order_id, product_id, product_name, category, qty, unit_price, discount_pct),
           _ingested_date || _source_file
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_delivery_logs', delivery_id,
           json_array(order_id, rider_id, pickup_time, delivery_time, zone, distance_km, status),
           _ingested_date || _source_file
    FROM raw_delivery_logs
    UNION ALL
    SELECT 'raw_customers', customer_id, json_array(name, email, phone, city, registered_on, loyalty_points),
           _ingested_date || _source_file
    FROM raw_customers
),
keys AS (
    SELECT table_name, key, count(*) AS copies, count(DISTINCT content) AS versions,
           count(DISTINCT content) FILTER (load = newest) AS newest_versions
    FROM (SELECT *, max(load) OVER (PARTITION BY table_name, key) AS newest FROM contents)
    GROUP BY ALL
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) AS key_count, count(key) FILTER (copies > 1) AS repeated_keys,
       count(key) FILTER (versions > 1) AS conflicting_keys, count(key) FILTER (newest_versions > 1) AS tied_keys
FROM (VALUES ('raw_orders'), ('raw_order_items'), ('raw_delivery_logs'), ('raw_customers')) AS t (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
