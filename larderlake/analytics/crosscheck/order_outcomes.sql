SELECT date_trunc('week', order_date)::DATE AS week_start, city, payment_mode, count(*) AS order_count,
       count(*) FILTER (status = 'delivered') AS delivered_orders,
       count(*) FILTER (status = 'returned') AS returned_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (status IS NULL OR status NOT IN ('delivered', 'returned', 'cancelled')) AS other_orders,
       cancelled_orders / order_count AS cancel_rate,
       returned_orders / nullif(delivered_orders + returned_orders, 0) AS return_rate,
       coalesce(sum(order_total) FILTER (status IN ('returned', 'cancelled')), 0)::DECIMAL(21, 2) AS lost_value
FROM {{silver_orders}}
GROUP BY 1, 2, 3
