WITH stored AS (
    WITH raw_customers AS (SELECT * FROM main.raw_customers WHERE _ingested_date < DATE '2024-03-01')
    SELECT * FROM {{silver_customers}}
),
batch AS (
    WITH raw_customers AS (SELECT * FROM main.raw_customers WHERE _ingested_date >= DATE '2024-03-01')
    SELECT * FROM {{silver_customers}}
)
SELECT c.*,
       CASE WHEN s._ingested_date IS NULL THEN 'inserted'
            WHEN b._ingested_date IS NULL THEN 'kept'
            WHEN row(s.name, s.email, s.phone, s.city, s.registered_on, s.loyalty_points) IS DISTINCT FROM
                 row(b.name, b.email, b.phone, b.city, b.registered_on, b.loyalty_points) THEN 'updated'
            ELSE 'resent' END AS merge_action
FROM {{silver_customers}} AS c
LEFT JOIN stored AS s ON s.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN batch AS b ON b.customer_id IS NOT DISTINCT FROM c.customer_id
