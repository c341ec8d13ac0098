-- Every river station's position once the station sheet is applied.
-- uses: sheet_places
SELECT station_id,
       CASE WHEN p.lat IS NULL THEN 'kept' WHEN l.lat IS NULL THEN 'added'
            WHEN p.lat = l.lat AND p.lng = l.lng THEN 'confirmed' ELSE 'moved' END AS outcome,
       coalesce(p.location_name, l.location_name) AS location_name,
       coalesce(p.lat, l.lat) AS lat, coalesce(p.lng, l.lng) AS lng
FROM stations
LEFT JOIN locations AS l USING (location_id)
LEFT JOIN sheet_places AS p ON station_code = CAST(station_id AS VARCHAR)
WHERE archive = 'surface'
