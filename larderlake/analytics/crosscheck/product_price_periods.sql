WITH prices AS (
    SELECT product_id, order_date::DATE AS day, unit_price, count(*) AS lines
    FROM {{silver_order_items}} JOIN {{silver_orders}} USING (order_id)
    WHERE product_id IS NOT NULL AND unit_price > 0 AND order_date IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT product_id, day, first(unit_price ORDER BY lines DESC, unit_price) AS price, sum(lines) AS lines
    FROM prices
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS run
    FROM days
)
SELECT product_id, min(day) AS first_date, max(day) AS last_date, price AS unit_price,
       lag(price) OVER (PARTITION BY product_id ORDER BY min(day)) AS previous_price,
       sum(lines)::BIGINT AS line_count
FROM runs
GROUP BY product_id, price, run
