-- One row per cell of the fused series; is_own marks the columns that the station's archive delivers.
-- uses: fused_series
SELECT *, if(archive = 'surface', name NOT IN ('sun_duration', 'snow_depth'), name IN (
           'level', 'level_diff', 'sun_duration', 'cloud_cover_avg', 'precipitation', 'snow_accumulation',
           'snow_depth', 'temperature_avg', 'temperature_min', 'temperature_max')) AS is_own
FROM fused_series UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (station_id, measured_on, archive))))
