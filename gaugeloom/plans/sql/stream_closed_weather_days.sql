-- The rolled-up days that ended at least 25 hours before the last usable reading.
-- uses: stream_daily_weather
SELECT * FROM stream_daily_weather
WHERE weather_day + INTERVAL 49 HOURS <= (
    SELECT max(observed_at) FROM weather_hours
    WHERE sent_at <= observed_at + INTERVAL 24 HOURS AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
)
