WITH lines AS (
    SELECT *, first(line_text) OVER (PARTITION BY file_path ORDER BY place) AS header,
           len(first(cell) OVER (PARTITION BY file_path ORDER BY place)) AS width
    FROM {{csv_lines}}
)
SELECT file_path, line_no, line_text,
       CASE WHEN verdict <> 'ok' THEN 'bad_header'
            WHEN line_text = header THEN 'repeated_header'
            WHEN len(cell) <> width THEN 'field_count'
            WHEN cell[1] IS NULL THEN 'missing_key'
            WHEN folder = 'order_items' AND cell[6] IS NOT NULL AND whole[6] IS NULL
              OR cell[7] IS NOT NULL AND number[7] IS NULL
              OR folder = 'order_items' AND cell[8] IS NOT NULL AND number[8] IS NULL
            THEN 'bad_number' END AS reason
FROM lines JOIN {{csv_header_check}} USING (file_path)
WHERE place > 1 AND reason IS NOT NULL
