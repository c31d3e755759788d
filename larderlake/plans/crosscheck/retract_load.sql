WITH earlier AS (SELECT *, -1 AS sign FROM {{lake_rows}})
FROM (
    -- From here on the raw tables lack the bad load.
    WITH raw_orders AS (FROM main.raw_orders WHERE _ingested_date <> DATE '2024-03-10'),
    raw_order_items AS (FROM main.raw_order_items WHERE _ingested_date <> DATE '2024-03-10'),
    raw_delivery_logs AS (FROM main.raw_delivery_logs WHERE _ingested_date <> DATE '2024-03-10'),
    raw_customers AS (FROM main.raw_customers WHERE _ingested_date <> DATE '2024-03-10'),
    silver AS (SELECT * FROM {{build_silver}}),
    figures AS (
        SELECT 'bronze' AS layer, 'raw_' || table_name AS table_name, bronze_rows AS row_count,
               NULL::DECIMAL(28, 2) AS control_total
        FROM silver
        UNION ALL SELECT 'silver', table_name, row_count, control_total FROM silver
        UNION ALL SELECT 'gold', * FROM {{build_gold}}
    ),
    balances AS (
        SELECT layer, table_name, content, sum(sign) AS balance
        FROM (FROM earlier UNION ALL SELECT *, 1 FROM {{lake_rows}})
        GROUP BY ALL
    )
    SELECT figures.*, sum(greatest(balance, 0))::BIGINT AS rows_added,
           sum(greatest(-balance, 0))::BIGINT AS rows_removed
    FROM figures LEFT JOIN balances USING (layer, table_name)
    GROUP BY ALL
)
