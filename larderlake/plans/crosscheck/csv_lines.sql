-- The non-blank lines of the waiting CSV files, split into fields. Place 1 is the header.
SELECT *,
       split_part(file_path, '/', 1) AS folder,
       row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place,
       [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS cell,
       [if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS INTEGER), NULL) FOR text IN cell] AS whole,
       [if(regexp_full_match(text, '[-+.\deE ]+') AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
        FOR text IN cell] AS number
FROM landing_csv_lines
WHERE trim(line_text, ' ') <> '' AND contains(file_path, '/')
