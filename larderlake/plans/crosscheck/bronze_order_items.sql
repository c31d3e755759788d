SELECT cell[1] AS item_id, cell[2] AS order_id, cell[3] AS product_id, cell[4] AS product_name,
       cell[5] AS category,
       whole[6] AS qty, number[7] AS unit_price, number[8] AS discount_pct,
       DATE '2024-04-08' AS _ingested_date, file_path AS _source_file
FROM {{csv_lines}}
WHERE folder = 'order_items' AND place > 1
