-- The last delivered line of every station day.
-- uses: station_lines
SELECT archive, station_id, measured_on, file_id, flow, altitude, level
FROM station_lines
QUALIFY row_number() OVER (PARTITION BY archive, station_id, measured_on ORDER BY file_id DESC, line_no DESC) = 1
