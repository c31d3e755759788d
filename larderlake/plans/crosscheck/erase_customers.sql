-- Inside this statement bronze has already lost the contact data.
WITH due AS (
    SELECT DISTINCT customer_id, true AS is_due FROM erasure_requests
    WHERE requested_on IS NULL OR requested_on <= DATE '2024-04-08'
),
raw_customers AS (
    SELECT * EXCLUDE (is_due)
             REPLACE (CASE WHEN is_due IS NULL THEN email END AS email,
                      CASE WHEN is_due IS NULL THEN phone END AS phone)
    FROM main.raw_customers LEFT JOIN due USING (customer_id)
)
SELECT 'bronze' AS layer, * FROM raw_customers
UNION ALL
SELECT 'silver', * REPLACE (registered_on::VARCHAR AS registered_on) FROM {{silver_customers}}
UNION ALL
SELECT 'gold', customer_id, name, email, phone, city, registered_on::VARCHAR, loyalty_points, NULL, NULL
FROM {{customer_summary}}
