-- The weather locations of the bodies that have a fully available river station.
-- uses: station_availability
SELECT body_id, body_name, location_name, lat, lng, count(*) AS n_stations
FROM stations AS s
JOIN station_availability USING (archive, station_id)
JOIN water_bodies AS b USING (body_id)
JOIN locations AS l ON l.location_id = b.location_id
WHERE s.archive = 'surface' AND availability >= 1
GROUP BY ALL
