-- One row per row that the waiting files add to bronze.
SELECT 'raw_orders' AS table_name, order_id AS record_id, _ingested_date, _source_file FROM {{bronze_orders}}
UNION ALL SELECT 'raw_order_items', item_id, _ingested_date, _source_file FROM {{bronze_order_items}}
UNION ALL SELECT 'raw_delivery_logs', delivery_id, _ingested_date, _source_file FROM {{bronze_delivery_logs}}
UNION ALL SELECT 'raw_customers', customer_id, _ingested_date, _source_file FROM {{bronze_customers}}
