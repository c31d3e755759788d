-- Every order with the seconds until its first successful delivery.
SELECT o.order_id, city, order_date, o.status, order_total,
       date_diff('second', order_date, min(delivery_time) FILTER (d.status = 'success')) AS wait,
       count(*) FILTER (d.status = 'failed') > 0 AS had_failure
FROM {{silver_orders}} AS o LEFT JOIN {{silver_delivery_logs}} AS d ON d.order_id = o.order_id
GROUP BY 1, 2, 3, 4, 5
