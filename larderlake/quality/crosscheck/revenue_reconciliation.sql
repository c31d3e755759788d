SELECT order_date::DATE AS order_date,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
            WHEN o.customer_id IS NULL THEN 'guest'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            ELSE 'customer' END AS bucket,
       count(*) AS line_count, count(*) - count(net_price) AS unpriced_lines,
       coalesce(sum(net_price), 0)::DECIMAL(21, 2) AS amount
FROM {{silver_order_items}} AS i
LEFT JOIN {{silver_orders}} AS o ON o.order_id = i.order_id
LEFT JOIN {{silver_customers}} AS c ON c.customer_id = o.customer_id
GROUP BY 1, 2
