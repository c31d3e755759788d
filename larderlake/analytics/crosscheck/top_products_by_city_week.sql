WITH sales AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, city, product_id,
           coalesce(sum(net_price), 0)::DECIMAL(21, 2) AS revenue, coalesce(sum(qty), 0)::BIGINT AS units
    FROM {{sold_lines}}
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, city,
       (row_number() OVER (PARTITION BY week_start, city ORDER BY revenue DESC, product_id))::INTEGER AS sales_rank,
       product_id, revenue, units,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY week_start, city), 0) AS revenue_share
FROM sales
QUALIFY sales_rank <= 10
