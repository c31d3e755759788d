-- Every raw order row, typed, with its place in the survivor order of its key.
SELECT * REPLACE (
           nullif(customer_id, '') AS customer_id,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND order_date >= '0001'
                THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS order_date
       ),
       raw.order_date AS raw_order_date,
       row_number() OVER (
           PARTITION BY order_id
           ORDER BY _ingested_date DESC, _source_file DESC, raw.customer_id NULLS FIRST,
                    raw.order_date NULLS FIRST, city NULLS FIRST, payment_mode NULLS FIRST,
                    status NULLS FIRST
       ) AS place
FROM raw_orders AS raw
