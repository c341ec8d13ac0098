-- The daily rows of the forecast and sensor files together.
-- uses: load_weather_years, load_sensor_weather
SELECT *, 'forecast' AS provider FROM load_weather_years
UNION ALL BY NAME
SELECT *, 'sensor' AS provider FROM load_sensor_weather
