WITH layouts (folder, declared) AS (
    VALUES ('orders', ['order_id', 'customer_id', 'order_date', 'city', 'payment_mode', 'status']),
           ('order_items', ['item_id', 'order_id', 'product_id', 'product_name', 'category', 'qty',
                            'unit_price', 'discount_pct']),
           ('delivery', ['delivery_id', 'order_id', 'rider_id', 'pickup_time', 'delivery_time', 'zone',
                         'distance_km', 'status'])
),
headers AS (
    SELECT file_path, count(*) - 1 AS data_lines,
           [lower(coalesce(name, '')) FOR name IN first(cell ORDER BY place)] AS found
    FROM {{csv_lines}}
    GROUP BY file_path
)
SELECT file_path,
       CASE WHEN found IS NULL THEN 'empty'
            WHEN found = declared THEN 'ok'
            WHEN list_sort(found) = list_sort(declared) THEN 'reordered'
            ELSE 'mismatch' END AS verdict,
       len([name FOR name IN declared IF NOT list_contains(coalesce(found, []), name)])::INTEGER AS missing_columns,
       len([name FOR name IN coalesce(found, []) IF NOT list_contains(declared, name)])::INTEGER AS unknown_columns,
       coalesce(data_lines, 0) AS data_lines
FROM (SELECT DISTINCT file_path FROM landing_csv_lines)
JOIN layouts ON starts_with(file_path, folder || '/')
LEFT JOIN headers USING (file_path)
