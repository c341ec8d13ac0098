-- Every water body's weather location once the sites are attached.
-- uses: serving_entries
SELECT body_id, entry_id, coalesce(site_name, l.location_name) AS location_name,
       coalesce(e.lat, l.lat) AS lat, coalesce(e.lng, l.lng) AS lng,
       (SELECT count(*) FROM stations AS s WHERE s.body_id = b.body_id AND e.provider = 'sensor') AS n_stations_moved
FROM water_bodies AS b
LEFT JOIN serving_entries AS e USING (archive, body_name)
LEFT JOIN locations AS l USING (location_id)
