WITH headers AS (SELECT * FROM {{silver_orders}}), lines AS (SELECT * FROM {{silver_order_items}})
SELECT 'item_without_order' AS problem, item_id AS record_id, order_id AS missing_id
FROM lines ANTI JOIN headers USING (order_id)
UNION ALL
SELECT 'delivery_without_order', delivery_id, order_id
FROM {{silver_delivery_logs}} ANTI JOIN headers USING (order_id)
UNION ALL
SELECT 'order_without_customer', order_id, customer_id
FROM headers ANTI JOIN {{silver_customers}} USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'order_without_items', order_id, NULL
FROM headers ANTI JOIN lines USING (order_id)
