WITH earlier AS (
    WITH raw_orders AS (SELECT * FROM main.raw_orders WHERE _ingested_date <= DATE '2024-02-15'),
    raw_order_items AS (SELECT * FROM main.raw_order_items WHERE _ingested_date <= DATE '2024-02-15')
    SELECT * FROM {{silver_orders}}
)
SELECT e.*,
       row(e.customer_id, e.order_date, e.city, e.payment_mode, e.status, e.order_total, e.total_discount)
           IS DISTINCT FROM
       row(o.customer_id, o.order_date, o.city, o.payment_mode, o.status, o.order_total, o.total_discount)
           AS changed_since
FROM earlier AS e JOIN {{silver_orders}} AS o ON o.order_id IS NOT DISTINCT FROM e.order_id
