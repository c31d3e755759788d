WITH ranked AS (
    SELECT product_id, sum(net_price)::DECIMAL(21, 2) AS revenue, row_number() OVER ranking AS sales_rank,
           sum(sum(net_price)) OVER ranking AS so_far, sum(sum(net_price)) OVER () AS overall
    FROM {{sold_lines}}
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING sum(net_price) > 0
    WINDOW ranking AS (ORDER BY sum(net_price) DESC, product_id)
)
SELECT product_id, revenue, sales_rank, so_far::DOUBLE / overall AS cumulative_share,
       CASE WHEN so_far - revenue < overall * 0.80 THEN 'A' WHEN so_far - revenue < overall * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
