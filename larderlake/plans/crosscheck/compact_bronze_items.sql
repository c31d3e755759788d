SELECT item_id, order_id, product_id, product_name, category, qty, unit_price, discount_pct,
       max(_ingested_date) AS _ingested_date,
       first(_source_file ORDER BY _ingested_date DESC, _source_file DESC) AS _source_file,
       min(_ingested_date) AS first_ingested_date, count(*) AS copies
FROM raw_order_items
GROUP BY ALL
