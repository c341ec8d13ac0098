-- Every landed station day, compared with the stored one.
-- uses: load_measurement_files
WITH incoming AS (
    SELECT * FROM load_measurement_files
    QUALIFY row_number() OVER (PARTITION BY archive, station_id, measured_on ORDER BY file_id DESC, line_no DESC) = 1
), held AS (
    SELECT * FROM measurements
    QUALIFY measurement_id = max(measurement_id) OVER (PARTITION BY archive, station_id, measured_on)
)
SELECT archive, station_id, measured_on, i.flow, i.altitude, i.level,
       CASE WHEN station_name IS NULL THEN 'unknown_station' WHEN measurement_id IS NULL THEN 'inserted'
            WHEN (i.flow, i.altitude, i.level) IS NOT DISTINCT FROM (h.flow, h.altitude, h.level) THEN 'present'
            ELSE 'conflict' END AS outcome
FROM incoming AS i
LEFT JOIN stations USING (archive, station_id)
LEFT JOIN held AS h USING (archive, station_id, measured_on)
