WITH lines AS (
    SELECT *, first(line_text) OVER file AS header,
           [lower(name) FOR name IN first(cell) OVER file] AS names
    FROM {{csv_lines}}
    WINDOW file AS (PARTITION BY file_path ORDER BY place)
),
bound AS (
    SELECT *, folder = 'orders' AS is_order, folder = 'order_items' AS is_line, folder = 'delivery' AS is_trip,
           CASE WHEN is_line THEN list_position(names, 'qty') END AS qty_at,
           CASE WHEN is_line THEN list_position(names, 'unit_price') END AS price_at,
           CASE WHEN is_line THEN list_position(names, 'discount_pct') END AS discount_at,
           CASE WHEN is_trip THEN list_position(names, 'distance_km') END AS distance_at
    FROM lines JOIN {{csv_header_check}} USING (file_path)
    WHERE place > 1 AND verdict <> 'ok'
),
assessed AS (
    SELECT *,
           CASE WHEN line_text = header THEN 'repeated_header'
                WHEN len(cell) <> len(names) THEN 'field_count'
                WHEN cell[list_position(names, if(is_order, 'order_id', if(is_line, 'item_id', 'delivery_id')))] IS NULL
                THEN 'missing_key'
                WHEN cell[qty_at] IS NOT NULL AND whole[qty_at] IS NULL
                  OR cell[price_at] IS NOT NULL AND number[price_at] IS NULL
                  OR cell[discount_at] IS NOT NULL AND number[discount_at] IS NULL
                  OR cell[distance_at] IS NOT NULL AND number[distance_at] IS NULL
                THEN 'bad_number'
                ELSE 'loaded' END AS outcome
    FROM bound
)
SELECT file_path, line_no, outcome,
       cell[list_position(names, 'order_id')] AS order_id,
       CASE WHEN is_order THEN cell[list_position(names, 'customer_id')] END AS customer_id,
       CASE WHEN is_order THEN cell[list_position(names, 'order_date')] END AS order_date,
       CASE WHEN is_order THEN cell[list_position(names, 'city')] END AS city,
       CASE WHEN is_order THEN cell[list_position(names, 'payment_mode')] END AS payment_mode,
       CASE WHEN NOT is_line THEN cell[list_position(names, 'status')] END AS status,
       CASE WHEN is_line THEN cell[list_position(names, 'item_id')] END AS item_id,
       CASE WHEN is_line THEN cell[list_position(names, 'product_id')] END AS product_id,
       CASE WHEN is_line THEN cell[list_position(names, 'product_name')] END AS product_name,
       CASE WHEN is_line THEN cell[list_position(names, 'category')] END AS category,
       whole[qty_at] AS qty, number[price_at] AS unit_price, number[discount_at] AS discount_pct,
       CASE WHEN is_trip THEN cell[list_position(names, 'delivery_id')] END AS delivery_id,
       CASE WHEN is_trip THEN cell[list_position(names, 'rider_id')] END AS rider_id,
       CASE WHEN is_trip THEN cell[list_position(names, 'pickup_time')] END AS pickup_time,
       CASE WHEN is_trip THEN cell[list_position(names, 'delivery_time')] END AS delivery_time,
       CASE WHEN is_trip THEN cell[list_position(names, 'zone')] END AS zone,
       number[distance_at] AS distance_km
FROM assessed WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT file_path, line_no, outcome FROM assessed WHERE outcome <> 'loaded'
