WITH events AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT order_id, customer_id, order_date FROM {{order_versions}})
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY customer_id ORDER BY order_date) AS burst
    FROM events
)
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT order_id) AS order_count
FROM numbered
GROUP BY customer_id, burst
HAVING order_count >= 2
