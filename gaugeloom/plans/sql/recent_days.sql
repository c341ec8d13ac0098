-- The fused series with the last 23 days of four of its columns as lists, today first.
-- uses: fused_series
SELECT *, list_reverse(list(level_diff) OVER recent) AS changes, list_reverse(list(precipitation) OVER recent) AS rain,
       list_reverse(list(cloud_cover_avg) OVER recent) AS cloud,
       list_reverse(list(snow_accumulation) OVER recent) AS snow
FROM fused_series
WINDOW recent AS (PARTITION BY station_id ORDER BY measured_on ROWS 22 PRECEDING)
