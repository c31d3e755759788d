-- The stream ends up where the batch does.
SELECT * FROM {{daily_revenue_by_city}}
