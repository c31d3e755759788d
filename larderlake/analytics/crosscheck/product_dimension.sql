SELECT product_id,
       first(product_name ORDER BY name_lines DESC, product_name) AS product_name,
       first(category ORDER BY category_lines DESC, category) AS category,
       count(DISTINCT product_name) AS name_count, count(DISTINCT category) AS category_count,
       count(*) AS line_count,
       list(unit_price ORDER BY unit_price NULLS LAST)[(count(unit_price) + 1) // 2] AS median_price
FROM (
    SELECT *, count(product_name) OVER (PARTITION BY product_id, product_name) AS name_lines,
           count(category) OVER (PARTITION BY product_id, category) AS category_lines
    FROM {{silver_order_items}}
    WHERE product_id IS NOT NULL
)
GROUP BY product_id
