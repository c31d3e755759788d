WITH daily AS (
    SELECT * FROM {{customer_versions}}
    WHERE customer_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY customer_id, _ingested_date)
),
starts AS (
    SELECT * FROM daily
    QUALIFY [name, email, phone, city] IS DISTINCT FROM
            lag([name, email, phone, city]) OVER (PARTITION BY customer_id ORDER BY _ingested_date)
)
SELECT customer_id, (row_number() OVER by_load)::INTEGER AS version_no, name, sha256(email) AS email,
       sha256(phone) AS phone, city, _ingested_date AS valid_from,
       lead(_ingested_date) OVER by_load AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW by_load AS (PARTITION BY customer_id ORDER BY _ingested_date)
