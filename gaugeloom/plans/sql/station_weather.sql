-- The weather at each station's body, for every day of the study period.
-- uses: dated_weather
WITH used AS (
    SELECT * FROM dated_weather
    WHERE observed_at BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2018-01-01'
    QUALIFY weather_id = max(weather_id) OVER (PARTITION BY location_id, weather_day)
), calendar AS (
    SELECT station_id, b.location_id, DATE '2010-01-01' + CAST(unnest(range(2922)) AS INTEGER) AS weather_day
    FROM stations JOIN water_bodies AS b USING (body_id)
    WHERE b.location_id IN (SELECT location_id FROM used)
)
SELECT station_id, c.weather_day, used.* EXCLUDE (weather_id, location_id, observed_at, weather_day)
FROM calendar AS c LEFT JOIN used ON used.location_id = c.location_id AND used.weather_day = c.weather_day
