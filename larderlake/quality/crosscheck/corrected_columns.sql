WITH cells (table_name, id, loaded, column_name, value) AS (
    SELECT 'raw_orders', order_id, _ingested_date,
           unnest(['customer_id', 'order_date', 'city', 'payment_mode', 'status']),
           unnest([customer_id, order_date, city, payment_mode, status])
    FROM (
        FROM raw_orders
        QUALIFY 1 = row_number() OVER (
            PARTITION BY order_id, _ingested_date
            ORDER BY _source_file DESC, customer_id NULLS FIRST, order_date NULLS FIRST,
                     city NULLS FIRST, payment_mode NULLS FIRST, status NULLS FIRST
        )
    )
    UNION ALL
    SELECT 'raw_order_items', item_id, _ingested_date,
           unnest(['order_id', 'product_id', 'product_name', 'category', 'qty', 'unit_price', 'discount_pct']),
           unnest([order_id, product_id, product_name, category, qty::TEXT, (unit_price + 0.0)::TEXT, (discount_pct + 0.0)::TEXT])
    FROM (
        FROM raw_order_items
        QUALIFY 1 = row_number() OVER (
            PARTITION BY item_id, _ingested_date
            ORDER BY _source_file DESC, order_id NULLS FIRST, product_id NULLS FIRST,
                     product_name NULLS FIRST, category NULLS FIRST, qty NULLS FIRST,
                     unit_price NULLS FIRST, discount_pct NULLS FIRST
        )
    )
    UNION ALL
    SELECT 'raw_delivery_logs', delivery_id, _ingested_date,
           unnest(['order_id', 'rider_id', 'pickup_time', 'delivery_time', 'zone', 'distance_km', 'status']),
           unnest([order_id, rider_id, pickup_time, delivery_time, zone, (distance_km + 0.0)::TEXT, status])
    FROM (
        FROM raw_delivery_logs
        QUALIFY 1 = row_number() OVER (
            PARTITION BY delivery_id, _ingested_date
            ORDER BY _source_file DESC, order_id NULLS FIRST, rider_id NULLS FIRST,
                     pickup_time NULLS FIRST, delivery_time NULLS FIRST, zone NULLS FIRST,
                     distance_km NULLS FIRST, status NULLS FIRST
        )
    )
    UNION ALL
    SELECT 'raw_customers', customer_id, _ingested_date,
           unnest(['name', 'email', 'phone', 'city', 'registered_on', 'loyalty_points']),
           unnest([name, email, phone, city, registered_on, loyalty_points::TEXT])
    FROM (
        FROM raw_customers
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id, _ingested_date
            ORDER BY _source_file DESC, name NULLS FIRST, email NULLS FIRST,
                     phone NULLS FIRST, city NULLS FIRST, registered_on NULLS FIRST,
                     loyalty_points NULLS FIRST
        )
    )
),
steps AS (
    SELECT *, lag(value) OVER by_load AS old_value, loaded - min(loaded) OVER by_load AS age
    FROM cells
    WHERE id IS NOT NULL
    WINDOW by_load AS (PARTITION BY table_name, id, column_name ORDER BY loaded)
)
SELECT table_name, column_name, count(*) AS corrections,
       count(*) FILTER (old_value IS NULL) AS filled_in, count(*) FILTER (value IS NULL) AS emptied,
       avg(age) AS avg_age_days, max(age)::INTEGER AS max_age_days
FROM steps
WHERE age > 0 AND value IS DISTINCT FROM old_value
GROUP BY ALL
