SELECT grouping(order_month, city, category)::INTEGER AS rollup_level, order_month, city, category,
       coalesce(sum(net_price), 0)::DECIMAL(21, 2) AS revenue,
       coalesce(sum(discount_amount), 0)::DECIMAL(21, 2) AS discount,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM {{sold_lines}})
GROUP BY CUBE (order_month, city, category)
HAVING count(*) > 0
