WITH lines AS (
    SELECT order_id, count(*) AS line_count, count(DISTINCT product_id) AS product_count, sum(qty) AS units
    FROM {{silver_order_items}}
    GROUP BY order_id
),
trips AS (
    SELECT order_id, count(*) AS attempts, count(*) FILTER (status = 'failed') AS failed_attempts,
           min(pickup_time) AS first_pickup, min(delivery_time) FILTER (status = 'success') AS delivered_at
    FROM {{silver_delivery_logs}}
    GROUP BY order_id
)
SELECT o.* EXCLUDE (_ingested_date, _source_file),
       coalesce(line_count, 0) AS line_count, coalesce(product_count, 0) AS product_count,
       coalesce(units, 0)::BIGINT AS units, c.city AS home_city, registered_on,
       coalesce(attempts, 0) AS attempts, coalesce(failed_attempts, 0) AS failed_attempts,
       first_pickup, delivered_at
FROM {{silver_orders}} AS o
LEFT JOIN lines ON lines.order_id = o.order_id
LEFT JOIN trips ON trips.order_id = o.order_id
LEFT JOIN {{silver_customers}} AS c ON c.customer_id = o.customer_id
