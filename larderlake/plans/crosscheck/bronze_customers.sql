WITH objects AS (
    SELECT file_path, unnest(coalesce(records, [NULL::JSON])) AS record
    FROM {{json_documents}}
    WHERE starts_with(file_path, 'customers/') AND regexp_matches(file_text, '\S')
)
SELECT record ->> 'customer_id' AS customer_id, record ->> 'name' AS name, record ->> 'email' AS email,
       record ->> 'phone' AS phone, record ->> 'city' AS city, record ->> 'registered_on' AS registered_on,
       CASE WHEN json_type(record, 'loyalty_points') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'loyalty_points' AS INTEGER) END AS loyalty_points,
       DATE '2024-04-08' AS _ingested_date, file_path AS _source_file
FROM objects
