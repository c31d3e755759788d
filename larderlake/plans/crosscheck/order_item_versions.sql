-- Every raw order line, priced, with its place in the survivor order of its key.
WITH typed AS (
    SELECT * REPLACE (
               try_cast(round(try_cast(unit_price::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS unit_price,
               try_cast(round(try_cast(discount_pct::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(5, 2)) AS discount_pct
           ),
           raw.unit_price AS raw_unit_price,
           raw.discount_pct AS raw_discount_pct,
           row_number() OVER (
               PARTITION BY item_id
               ORDER BY _ingested_date DESC, _source_file DESC, order_id NULLS FIRST,
                        product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
                        qty NULLS FIRST, raw.unit_price NULLS FIRST, raw.discount_pct NULLS FIRST
           ) AS place
    FROM raw_order_items AS raw
)
SELECT *,
       try_cast(round(qty::DECIMAL(20, 0) * unit_price * (100 - discount_pct) * 0.01, 2) AS DECIMAL(10, 2)) AS net_price,
       try_cast(round(qty::DECIMAL(20, 0) * unit_price * discount_pct * 0.01, 2) AS DECIMAL(10, 2)) AS discount_amount
FROM typed
