-- Inside this statement the raw tables also hold the rows of the waiting files.
WITH raw_orders AS (SELECT * FROM main.raw_orders UNION ALL SELECT * FROM {{bronze_orders}}),
raw_order_items AS (SELECT * FROM main.raw_order_items UNION ALL SELECT * FROM {{bronze_order_items}}),
raw_delivery_logs AS (SELECT * FROM main.raw_delivery_logs UNION ALL SELECT * FROM {{bronze_delivery_logs}}),
raw_customers AS (SELECT * FROM main.raw_customers UNION ALL SELECT * FROM {{bronze_customers}}),
silver AS (SELECT * FROM {{build_silver}})
SELECT 'bronze' AS layer, 'raw_' || table_name AS table_name, bronze_rows AS row_count,
       NULL::DECIMAL(28, 2) AS control_total
FROM silver
UNION ALL SELECT 'silver', table_name, row_count, control_total FROM silver
UNION ALL SELECT 'gold', * FROM {{build_gold}}
