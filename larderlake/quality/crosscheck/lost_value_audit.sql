WITH headers AS (SELECT * FROM {{order_versions}} WHERE place = 1),
lines AS (SELECT * FROM {{order_item_versions}} WHERE place = 1),
attempts AS (SELECT * FROM {{delivery_versions}} WHERE place = 1),
accounts AS (SELECT * FROM {{customer_versions}} WHERE place = 1)
SELECT 'raw_orders' AS table_name, order_id AS record_id, 'order_date' AS column_name,
       raw_order_date AS raw_text, _source_file
FROM headers WHERE raw_order_date <> '' AND order_date IS NULL
UNION ALL SELECT 'raw_order_items', item_id, 'unit_price', NULL, _source_file
FROM lines WHERE raw_unit_price IS NOT NULL AND unit_price IS NULL
UNION ALL SELECT 'raw_order_items', item_id, 'discount_pct', NULL, _source_file
FROM lines WHERE raw_discount_pct IS NOT NULL AND discount_pct IS NULL
UNION ALL SELECT 'raw_delivery_logs', delivery_id, 'pickup_time', raw_pickup_time, _source_file
FROM attempts WHERE raw_pickup_time <> '' AND pickup_time IS NULL
UNION ALL SELECT 'raw_delivery_logs', delivery_id, 'delivery_time', raw_delivery_time, _source_file
FROM attempts WHERE raw_delivery_time <> '' AND delivery_time IS NULL
UNION ALL SELECT 'raw_delivery_logs', delivery_id, 'distance_km', NULL, _source_file
FROM attempts WHERE raw_distance_km IS NOT NULL AND distance_km IS NULL
UNION ALL SELECT 'raw_customers', customer_id, 'registered_on', raw_registered_on, _source_file
FROM accounts WHERE raw_registered_on <> '' AND registered_on IS NULL
