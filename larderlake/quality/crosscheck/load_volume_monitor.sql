WITH loaded AS (SELECT * FROM {{loaded_keys}}),
calendar AS (
    SELECT unnest(['raw_orders', 'raw_order_items', 'raw_delivery_logs', 'raw_customers']) AS table_name, load_date
    FROM (SELECT unnest(generate_series(min(_ingested_date), max(_ingested_date), INTERVAL 1 DAY))::DATE AS load_date
          FROM loaded)
),
volumes AS (
    SELECT c.table_name, load_date, count(_source_file) AS row_count, count(DISTINCT _source_file) AS file_count
    FROM calendar AS c LEFT JOIN loaded AS l ON l.table_name = c.table_name AND _ingested_date = load_date
    GROUP BY ALL
),
compared AS (
    SELECT v.*, median(e.row_count) AS usual_rows
    FROM volumes AS v
    LEFT JOIN volumes AS e ON e.table_name = v.table_name AND v.load_date - e.load_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'unknown'
            WHEN row_count < usual_rows / 2 THEN 'low' WHEN row_count > usual_rows * 1.5 THEN 'high'
            ELSE 'ok' END AS verdict
FROM compared
