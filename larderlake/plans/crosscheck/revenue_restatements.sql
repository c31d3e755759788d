-- Rebuilds the whole report after every load, and subtracts the report of the load before.
WITH loads AS (
    SELECT load_date, lead(load_date) OVER (ORDER BY load_date) AS next_load
    FROM (SELECT _ingested_date AS load_date FROM raw_orders UNION SELECT _ingested_date FROM raw_order_items)
),
lines AS (
    SELECT load_date, order_id, net_price
    FROM loads JOIN {{order_item_versions}} ON _ingested_date <= load_date
    QUALIFY place = min(place) OVER (PARTITION BY load_date, item_id)
),
totals AS (
    SELECT load_date, order_id, try_cast(sum(net_price) AS DECIMAL(10, 2)) AS order_total FROM lines GROUP BY ALL
),
headers AS (
    SELECT load_date, next_load, order_id, order_date::DATE AS order_date, city, status
    FROM loads JOIN {{order_versions}} ON _ingested_date <= load_date
    QUALIFY place = min(place) OVER (PARTITION BY load_date, order_id)
),
reports AS (
    SELECT load_date, next_load, order_date, city, coalesce(sum(order_total), 0) AS revenue,
           count(order_id) AS order_count
    FROM headers LEFT JOIN totals USING (load_date, order_id)
    WHERE status = 'delivered'
    GROUP BY ALL
)
SELECT load_date, order_date, city, sum(revenue)::DECIMAL(21, 2) AS revenue_change,
       sum(order_count)::BIGINT AS orders_change
FROM (
    SELECT load_date, order_date, city, revenue, order_count FROM reports
    UNION ALL
    SELECT next_load, order_date, city, -revenue, -order_count FROM reports WHERE next_load IS NOT NULL
)
GROUP BY ALL
HAVING revenue_change <> 0 OR orders_change <> 0
