-- The fused series with gaps filled by Lagrange interpolation, and the rest by zero.
-- uses: fused_cells
WITH points AS (
    SELECT *, CAST(measured_on - DATE '2010-01-01' AS DOUBLE) AS t, if(value IS NULL, NULL, t) AS known_at
    FROM fused_cells
), neighbours AS (
    SELECT *, lag(known_at, 2 IGNORE NULLS) OVER days AS t0, lag(value, 2 IGNORE NULLS) OVER days AS y0,
           lag(known_at IGNORE NULLS) OVER days AS t1, lag(value IGNORE NULLS) OVER days AS y1,
           lead(known_at IGNORE NULLS) OVER days AS t2, lead(value IGNORE NULLS) OVER days AS y2
    FROM points
    WINDOW days AS (PARTITION BY station_id, name ORDER BY t)
), cells AS (
    SELECT *, coalesce(value,
        y0 * (t - t1) * (t - t2) / ((t0 - t1) * (t0 - t2)) + y1 * (t - t0) * (t - t2) / ((t1 - t0) * (t1 - t2))
            + y2 * (t - t0) * (t - t1) / ((t2 - t0) * (t2 - t1)),
        y1 + (y2 - y1) * (t - t1) / (t2 - t1)) AS curve, coalesce(curve, 0) AS filled
    FROM neighbours
)
SELECT station_id, measured_on,
       max(filled) FILTER (name = 'level') AS level,
       max(filled) FILTER (name = 'level_diff') AS level_diff,
       max(filled) FILTER (name = 'day_time') AS day_time,
       max(filled) FILTER (name = 'sun_duration') AS sun_duration,
       max(filled) FILTER (name = 'precipitation') AS precipitation,
       max(filled) FILTER (name = 'snow_accumulation') AS snow_accumulation,
       max(filled) FILTER (name = 'snow_depth') AS snow_depth,
       max(filled) FILTER (name = 'temperature_avg') AS temperature_avg,
       max(filled) FILTER (name = 'temperature_min') AS temperature_min,
       max(filled) FILTER (name = 'temperature_max') AS temperature_max,
       max(filled) FILTER (name = 'cloud_cover_avg') AS cloud_cover_avg,
       max(filled) FILTER (name = 'cloud_cover_min') AS cloud_cover_min,
       max(filled) FILTER (name = 'cloud_cover_max') AS cloud_cover_max,
       max(filled) FILTER (name = 'dew_point_avg') AS dew_point_avg,
       max(filled) FILTER (name = 'dew_point_min') AS dew_point_min,
       max(filled) FILTER (name = 'dew_point_max') AS dew_point_max,
       max(filled) FILTER (name = 'humidity_avg') AS humidity_avg,
       max(filled) FILTER (name = 'humidity_min') AS humidity_min,
       max(filled) FILTER (name = 'humidity_max') AS humidity_max,
       max(filled) FILTER (name = 'pressure_avg') AS pressure_avg,
       max(filled) FILTER (name = 'pressure_min') AS pressure_min,
       max(filled) FILTER (name = 'pressure_max') AS pressure_max,
       max(filled) FILTER (name = 'precipitation_probability_avg') AS precipitation_probability_avg,
       max(filled) FILTER (name = 'precipitation_probability_min') AS precipitation_probability_min,
       max(filled) FILTER (name = 'precipitation_probability_max') AS precipitation_probability_max,
       max(filled) FILTER (name = 'precipitation_intensity_avg') AS precipitation_intensity_avg,
       max(filled) FILTER (name = 'precipitation_intensity_min') AS precipitation_intensity_min,
       max(filled) FILTER (name = 'precipitation_intensity_max') AS precipitation_intensity_max,
       CAST(count(curve) - count(value) AS INTEGER) AS n_interpolated,
       CAST(count(*) - count(curve) AS INTEGER) AS n_zeroed
FROM cells
GROUP BY station_id, measured_on
