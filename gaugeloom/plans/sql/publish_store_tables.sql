-- What the store holds for each station that is listed or has measurements.
WITH totals AS (
    SELECT station_id, count(*) AS n_measurements, count(DISTINCT measured_on) AS n_days,
           min(measured_on) AS first_day, max(measured_on) AS last_day
    FROM measurements
    GROUP BY station_id
)
SELECT station_id, stations.archive, station_name, body_name, location_name,
       coalesce(n_measurements, 0) AS n_measurements, coalesce(n_days, 0) AS n_days, first_day, last_day,
       (SELECT count(*) FROM daily_weather WHERE daily_weather.location_id = water_bodies.location_id) AS n_weather_rows
FROM stations
FULL JOIN totals USING (station_id)
LEFT JOIN water_bodies USING (body_id)
LEFT JOIN locations ON locations.location_id = stations.location_id
