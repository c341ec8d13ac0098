-- Every landed site day, compared with the stored weather.
-- uses: landed_weather, dated_weather
WITH incoming AS (
    SELECT *, DATE '1970-01-01' + CAST(round_even(observed_epoch / 86400, 0) AS INTEGER) AS weather_day
    FROM landed_weather
    WHERE observed_epoch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, weather_day ORDER BY file_id DESC, pos DESC, forecast_date DESC) = 1
), placed AS (
    SELECT site, min(location_id) AS location_id
    FROM (SELECT * FROM weather_sites QUALIFY entry_id = min(entry_id) OVER (PARTITION BY site))
    JOIN locations USING (lat, lng)
    GROUP BY site
)
SELECT site, weather_day, location_id,
       CASE WHEN location_id IS NULL THEN 'unknown_site' WHEN held THEN 'updated' ELSE 'inserted' END AS outcome,
       precipitation, temperature_avg
FROM incoming
LEFT JOIN placed USING (site)
LEFT JOIN (SELECT DISTINCT location_id, weather_day, true AS held FROM dated_weather) USING (location_id, weather_day)
