-- Each waiting JSON file with the list of its records, which is null if the file is not JSON.
SELECT file_path, file_text,
       CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN document IS NOT NULL THEN [document] END AS records
FROM (SELECT *, (CASE WHEN json_valid(file_text) THEN file_text END)::JSON AS document FROM landing_json_files)
