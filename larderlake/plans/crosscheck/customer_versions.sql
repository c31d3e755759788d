-- Every raw customer row, typed but not masked, with its place in the survivor order of its key.
SELECT * REPLACE (
           CASE WHEN regexp_full_match(registered_on, '\d{4}-\d\d-\d\d') AND registered_on >= '0001'
                THEN try_cast(registered_on AS DATE) END AS registered_on
       ),
       raw.registered_on AS raw_registered_on,
       row_number() OVER (
           PARTITION BY customer_id
           ORDER BY _ingested_date DESC, _source_file DESC, name NULLS FIRST, email NULLS FIRST,
                    phone NULLS FIRST, city NULLS FIRST, raw.registered_on NULLS FIRST,
                    loyalty_points NULLS FIRST
       ) AS place
FROM raw_customers AS raw
