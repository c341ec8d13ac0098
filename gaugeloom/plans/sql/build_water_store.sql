-- The catalogued stations that have a usable file, with their position and loaded days.
-- uses: current_files, station_headers, station_lines, sheet_places
WITH archives AS (
    SELECT file_id AS catalog_id, unnest(json_keys(document)) AS archive, unnest(document -> '$.*') AS bodies
    FROM current_files
    WHERE kind = 'water_catalog'
), listings AS (
    SELECT catalog_id, archive, generate_subscripts(json_keys(bodies), 1) AS listing_no,
           unnest(json_keys(bodies)) AS body_name, unnest(bodies -> '$.*') AS listing
    FROM archives
), listed AS (
    SELECT *, unnest(json_keys(listing -> 'stations')) AS code, unnest(listing -> '$.stations.*') ->> 'name' AS name
    FROM listings
), chosen AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY archive, code
        ORDER BY len(json_keys(listing -> 'stations')) DESC, catalog_id DESC, listing_no DESC) = 1
)
SELECT c.archive, h.station_id, body_name,
       replace(name, '[', if(name = upper(name) AND name != lower(name), 'Š', 'š')) AS station_name,
       location_name, lat, lng, count(line_no) AS n_measurements,
       min(measured_on) AS first_day, max(measured_on) AS last_day
FROM chosen AS c
JOIN current_files AS f ON f.file_path = concat('water/raw/', c.archive, '/', listing ->> 'dir', '/', code, '.csv')
JOIN station_headers AS h USING (file_id)
LEFT JOIN station_lines USING (file_id)
LEFT JOIN sheet_places ON station_code = code
GROUP BY ALL
