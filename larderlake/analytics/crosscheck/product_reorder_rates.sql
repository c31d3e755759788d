WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY product_id, customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT product_id, customer_id, order_date::DATE AS day FROM {{sold_lines}})
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND day IS NOT NULL
)
SELECT product_id, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       repeat_buyers / buyers AS reorder_rate, median(gap) AS median_gap_days
FROM gaps
GROUP BY product_id
