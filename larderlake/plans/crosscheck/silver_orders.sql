WITH totals AS (
    SELECT order_id, sum(net_price) AS net, sum(discount_amount) AS discount
    FROM {{silver_order_items}}
    GROUP BY order_id
)
SELECT o.* EXCLUDE (raw_order_date, place),
       try_cast(coalesce(net, 0) AS DECIMAL(10, 2)) AS order_total,
       try_cast(coalesce(discount, 0) AS DECIMAL(10, 2)) AS total_discount
FROM {{order_versions}} AS o LEFT JOIN totals ON totals.order_id = o.order_id
WHERE place = 1
