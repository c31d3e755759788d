WITH checked AS (
    SELECT order_id, o.status, count(d._source_file) AS attempts,
           count(*) FILTER (d.status = 'success') AS successes,
           bool_or(pickup_time < order_date) AS early_pickup, bool_or(delivery_time < pickup_time) AS early_end
    FROM {{silver_orders}} AS o LEFT JOIN {{silver_delivery_logs}} AS d USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM (
    SELECT order_id,
           unnest([CASE WHEN status IN ('delivered', 'returned') AND successes = 0 THEN 'no_success' END,
                   CASE WHEN status = 'cancelled' AND successes >= 1 THEN 'cancelled_but_delivered' END,
                   CASE WHEN successes > 1 THEN 'delivered_twice' END,
                   CASE WHEN early_pickup THEN 'pickup_before_order' END,
                   CASE WHEN early_end THEN 'ends_before_pickup' END]) AS conflict,
           status, attempts, successes
    FROM checked
)
WHERE conflict IS NOT NULL
