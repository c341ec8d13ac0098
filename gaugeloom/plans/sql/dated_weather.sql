-- The stored weather rows that have a stamp, with the day whose midnight is nearest to it.
SELECT *, DATE '1970-01-01' + CAST(round_even(epoch(observed_at) / 86400, 0) AS INTEGER) AS weather_day
FROM daily_weather
WHERE observed_at IS NOT NULL
