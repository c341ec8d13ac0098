-- Per water body of a newly built store: its stations, measurements and weather.
-- uses: build_water_store, serving_entries, landed_weather
SELECT archive, body_name, count(*) AS n_stations, CAST(sum(n_measurements) AS BIGINT) AS n_measurements,
       provider, site, coalesce(n_rows, 0) AS n_weather_rows,
       count(*) FILTER (provider = 'sensor' OR s.lat IS NOT NULL) AS n_located
FROM build_water_store AS s
LEFT JOIN serving_entries USING (archive, body_name)
LEFT JOIN (SELECT provider, site, count(*) AS n_rows FROM landed_weather GROUP BY ALL) USING (provider, site)
GROUP BY ALL
