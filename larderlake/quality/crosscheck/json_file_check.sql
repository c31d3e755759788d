WITH files AS (
    SELECT file_path,
           coalesce(len([record FOR record IN records IF json_type(record) <> 'OBJECT']) = 0, false) AS is_valid,
           CASE WHEN is_valid THEN records END AS objects,
           ['customer_id', 'name', 'email', 'phone', 'city', 'registered_on'] AS texts,
           list_append(texts, 'loyalty_points') AS declared
    FROM {{json_documents}}
)
SELECT file_path, is_valid, len(objects) AS object_count,
       len([o FOR o IN objects IF NOT list_has_all(json_keys(o), declared)]) AS incomplete_objects,
       len([o FOR o IN objects IF
            len([name FOR name IN texts IF json_type(o, name) NOT IN ('VARCHAR', 'NULL')]) > 0
            OR json_type(o, 'loyalty_points') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            OR json_type(o, 'loyalty_points') <> 'NULL' AND try_cast(o ->> 'loyalty_points' AS INTEGER) IS NULL
       ]) AS mistyped_objects,
       array_to_string(list_sort(list_distinct(
           [name FOR name IN flatten([json_keys(o) FOR o IN objects]) IF NOT list_contains(declared, name)]
       )), ',') AS unknown_fields
FROM files
