-- Dangling ids, empty bodies, repeated days and untimed weather.
SELECT 'measurement_station' AS check_name, station_id AS subject_id, count(*) AS n
FROM measurements ANTI JOIN stations USING (station_id) GROUP BY station_id
UNION ALL
SELECT 'weather_location', location_id, count(*)
FROM daily_weather ANTI JOIN locations USING (location_id) GROUP BY location_id
UNION ALL
SELECT 'station_body', station_id, 1 FROM stations ANTI JOIN water_bodies USING (body_id)
UNION ALL
SELECT 'station_location', station_id, 1 FROM stations ANTI JOIN locations USING (location_id)
UNION ALL
SELECT 'body_location', body_id, 1 FROM water_bodies ANTI JOIN locations USING (location_id)
UNION ALL
SELECT 'empty_body', body_id, 1 FROM water_bodies ANTI JOIN stations USING (body_id)
UNION ALL
SELECT 'repeated_day', station_id, count(*)
FROM (SELECT station_id FROM measurements GROUP BY station_id, measured_on HAVING count(*) > 1) GROUP BY station_id
UNION ALL
SELECT 'untimed_weather', location_id, count(*) FROM daily_weather WHERE observed_at IS NULL GROUP BY location_id
