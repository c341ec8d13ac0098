-- The loadable lines of every delivery of every station file.
-- uses: station_cells, station_headers
WITH lines AS (
    SELECT *, CAST(try_strptime(cells[1], '%d.%m.%Y') AS DATE) AS measured_on,
           [nullif(cells[flow_at], ''), nullif(cells[altitude_at], ''), nullif(cells[level_at], '')] AS texts
    FROM station_cells JOIN station_headers USING (file_id)
    WHERE line_no > 1 AND regexp_full_match(cells[1], '\d\d?\.\d\d?\.\d{4}')
)
SELECT file_id, line_no, archive, station_id, measured_on, try_cast(texts[1] AS DOUBLE) AS flow,
       try_cast(texts[2] AS DOUBLE) AS altitude, try_cast(texts[3] AS DOUBLE) AS level
FROM lines
WHERE measured_on IS NOT NULL
  AND list_bool_and(list_transform(texts, lambda text: regexp_full_match(text, '-?\d+(\.\d+)?')))
