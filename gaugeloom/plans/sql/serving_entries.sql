-- The settings entry that supplies each named water body's weather.
SELECT * FROM (SELECT *, unnest(body_names) AS body_name FROM weather_sites)
QUALIFY row_number() OVER (PARTITION BY archive, body_name ORDER BY provider = 'sensor' DESC, entry_id DESC) = 1
