WITH firsts AS (
    SELECT zone, status, pickup_time, count(*) OVER of_order AS attempts,
           min(pickup_time) FILTER (status = 'success') OVER of_order AS successful_pickup
    FROM {{silver_delivery_logs}}
    WHERE status IN ('success', 'failed') AND order_id IS NOT NULL AND pickup_time IS NOT NULL
    WINDOW of_order AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pickup_time, delivery_id NULLS FIRST) = 1
)
SELECT zone, count(*) AS order_count, avg((status = 'success')::INTEGER) AS first_attempt_rate,
       count(successful_pickup) FILTER (status = 'failed') AS recovered_orders,
       count(*) - count(successful_pickup) AS undelivered_orders,
       sum(attempts - 1)::BIGINT AS extra_trips,
       avg(epoch(successful_pickup) - epoch(pickup_time)) FILTER (status = 'failed') / 60
           AS avg_recovery_mins
FROM firsts
GROUP BY zone
