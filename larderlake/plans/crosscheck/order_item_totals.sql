SELECT order_id, sum(net_price)::DECIMAL(21, 2) AS order_total,
       sum(discount_amount)::DECIMAL(21, 2) AS total_discount
FROM {{silver_order_items}}
GROUP BY order_id
