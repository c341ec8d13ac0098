-- The last delivery of every path, with its text as JSON where that is valid.
SELECT *, try_cast(file_text AS JSON) AS document
FROM landed_files
QUALIFY file_id = max(file_id) OVER (PARTITION BY file_path)
