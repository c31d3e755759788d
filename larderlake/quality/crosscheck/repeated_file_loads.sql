WITH contents (table_name, _source_file, _ingested_date, content) AS (
    SELECT 'raw_orders', _source_file, _ingested_date,
           json_array(order_id, customer_id, order_date, city, payment_mode, status)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', _source_file, _ingested_date,
           json_array(item_id, order_id, product_id, product_name, category, qty, unit_price, discount_pct)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_delivery_logs', _source_file, _ingested_date,
           json_array(delivery_id, order_id, rider_id, pickup_time, delivery_time, zone, distance_km, status)
    FROM raw_delivery_logs
    UNION ALL
    SELECT 'raw_customers', _source_file, _ingested_date,
           json_array(customer_id, name, email, phone, city, registered_on, loyalty_points)
    FROM raw_customers
),
loads AS (
    SELECT table_name, _source_file, _ingested_date, count(*) AS loaded,
           list(content::VARCHAR ORDER BY content::VARCHAR) AS whole
    FROM contents
    GROUP BY ALL
)
SELECT table_name, _source_file, count(*) AS load_count, min(_ingested_date) AS first_load,
       max(_ingested_date) AS last_load, sum(loaded)::BIGINT AS row_count,
       count(DISTINCT whole) = 1 AS is_unchanged
FROM loads
GROUP BY ALL
HAVING load_count > 1
