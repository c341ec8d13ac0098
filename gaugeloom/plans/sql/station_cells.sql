-- The trimmed, unquoted cells of every line of every station file.
WITH lines AS (
    SELECT file_id, file_path, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS texts FROM landed_files WHERE kind = 'station_csv')
)
SELECT file_id, file_path, CAST(line_no AS INTEGER) AS line_no,
       list_transform(regexp_extract_all(line || ';', '((?:"[^"]*"|[^;])*);', 1),
           lambda cell: trim(regexp_replace(cell, '^\s*"(.*)"\s*$', '\1'), ' ' || chr(9) || chr(13))) AS cells
FROM lines
