-- The column of each value in every usable station file.
-- uses: station_cells
SELECT file_id, split_part(file_path, '/', 3) AS archive, CAST(parse_filename(file_path, true) AS BIGINT) AS station_id,
       list_position(list_transform(cells, lambda h: archive = 'surface' AND h ILIKE '%pretok%'), true) AS flow_at,
       list_position(list_transform(cells, lambda h: archive = 'ground' AND h ILIKE '%nivo%'), true) AS altitude_at,
       list_position(list_transform(cells, lambda h: h ILIKE '%vodostaj%'), true) AS level_at
FROM station_cells
WHERE line_no = 1 AND coalesce(flow_at, altitude_at, level_at) IS NOT NULL
