-- The lines of delivered orders.
SELECT i.*, customer_id, order_date, city
FROM {{silver_order_items}} AS i JOIN {{order_versions}} USING (order_id)
WHERE place = 1 AND status = 'delivered'
