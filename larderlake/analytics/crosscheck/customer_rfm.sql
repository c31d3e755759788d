WITH buyers AS (
    SELECT customer_id, (DATE '2024-03-25' - max(order_date)::DATE)::INTEGER AS recency_days,
           count(*) AS order_count, coalesce(sum(order_total), 0)::DECIMAL(21, 2) AS total_spend
    FROM {{silver_orders}}
    WHERE status = 'delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
