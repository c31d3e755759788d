SELECT cell[1] AS order_id, cell[2] AS customer_id, cell[3] AS order_date, cell[4] AS city,
       cell[5] AS payment_mode, cell[6] AS status,
       DATE '2024-04-08' AS _ingested_date, file_path AS _source_file
FROM {{csv_lines}}
WHERE folder = 'orders' AND place > 1
