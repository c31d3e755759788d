SELECT cell[1] AS delivery_id, cell[2] AS order_id, cell[3] AS rider_id, cell[4] AS pickup_time,
       cell[5] AS delivery_time, cell[6] AS zone, number[7] AS distance_km,
       cell[8] AS status, DATE '2024-04-08' AS _ingested_date, file_path AS _source_file
FROM {{csv_lines}}
WHERE folder = 'delivery' AND place > 1
