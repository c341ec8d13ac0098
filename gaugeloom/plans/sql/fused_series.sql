-- Level, change and weather per station and day.
-- uses: level_series, dated_weather
WITH weather AS (
    SELECT * FROM dated_weather QUALIFY weather_id = max(weather_id) OVER (PARTITION BY location_id, weather_day)
)
SELECT station_id, measured_on, s.archive, level, level_diff, CAST(day_time AS DOUBLE) AS day_time,
       w.* EXCLUDE (weather_id, location_id, observed_at, weather_day, day_time, uv_index_avg, uv_index_min,
           uv_index_max)
FROM level_series AS s
LEFT JOIN water_bodies AS b USING (body_id)
LEFT JOIN weather AS w ON w.location_id = b.location_id AND w.weather_day = s.measured_on
