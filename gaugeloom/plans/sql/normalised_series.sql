-- Change, three-day rain and four-day cloud cover, each over its largest magnitude in the station.
-- uses: recent_days
SELECT station_id, measured_on,
       level_diff / nullif(max(abs(level_diff)) OVER station, 0) AS change_norm,
       wet / nullif(max(abs(wet)) OVER station, 0) AS rain_norm,
       grey / nullif(max(abs(grey)) OVER station, 0) AS cloud_norm
FROM (SELECT *, (rain[1] + rain[2] + rain[3]) / 3 AS wet, (cloud[1] + cloud[2] + cloud[3] + cloud[4]) / 4 AS grey
      FROM recent_days)
WINDOW station AS (PARTITION BY station_id)
