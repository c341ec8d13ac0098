-- The loadable lines of the last delivery of every station file.
-- uses: station_lines, current_files
SELECT * FROM station_lines WHERE file_id IN (SELECT file_id FROM current_files)
