WITH placed AS (
    SELECT DISTINCT order_id, order_date FROM {{order_versions}} WHERE order_id IS NOT NULL AND order_date IS NOT NULL
),
picked AS (SELECT DISTINCT delivery_id, order_id, pickup_time FROM {{delivery_versions}} WHERE delivery_id IS NOT NULL)
SELECT o.order_id, order_date, delivery_id, pickup_time, date_diff('second', order_date, pickup_time) AS wait_seconds
FROM placed AS o
LEFT JOIN picked AS p ON p.order_id = o.order_id AND date_diff('second', order_date, pickup_time) BETWEEN 0 AND 1800
