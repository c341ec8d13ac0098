-- The fully available river stations with their body and position.
-- uses: station_availability
SELECT station_id, station_name, body_name, location_name, lat, lng, availability,
       count(DISTINCT body_name) OVER () AS n_bodies
FROM stations AS s
JOIN station_availability USING (archive, station_id)
JOIN locations USING (location_id)
JOIN water_bodies USING (body_id)
WHERE s.archive = 'surface' AND availability >= 1
