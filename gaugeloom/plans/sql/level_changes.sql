-- The days with a level change, numbered from 0, with the change rounded for binning.
-- uses: level_series
SELECT station_id, measured_on, round(level_diff, 6) AS v, count(*) OVER (PARTITION BY station_id) AS n,
       row_number() OVER (PARTITION BY station_id ORDER BY measured_on) - 1 AS day_no
FROM level_series
WHERE level_diff IS NOT NULL
