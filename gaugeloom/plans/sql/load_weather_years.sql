-- The hour records of the yearly weather files, rolled up by day.
-- uses: current_files
WITH days AS (
    SELECT file_id, split_part(file_path, '/', 3) AS site,
           unnest(json_keys(document)) AS day_key, unnest(document -> '$.*') AS entry
    FROM current_files
    WHERE kind = 'weather_year'
), records AS (
    SELECT file_id, CAST(day_key AS DATE) AS forecast_date, site, CAST(entry ->> 'time' AS BIGINT) AS observed_epoch,
           CAST(entry ->> 'sunset_time' AS BIGINT) - CAST(entry ->> 'sunrise_time' AS BIGINT) AS day_time,
           unnest(entry -> '$.hourly[*]') AS record
    FROM days
), numbers AS (
    SELECT *, map_from_entries(list_transform(
               list_filter(list_distinct(json_keys(record)),
                   lambda k: json_type(record -> k) IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
               lambda k: {'key': k, 'value': CAST(record ->> k AS DOUBLE)})) AS number,
           number['precipAccumulation'] IS NOT NULL AND (record ->> 'precipType') = 'snow' AS is_snow
    FROM records
)
SELECT file_id, forecast_date, site, observed_epoch, day_time,
       sum(CASE WHEN is_snow THEN 0 ELSE coalesce(number['precipIntensity'] * number['precipProbability'], 0) END)
           AS precipitation,
       sum(CASE WHEN is_snow THEN number['precipAccumulation'] ELSE 0 END) AS snow_accumulation,
       avg(number['temperature']) AS temperature_avg,
       min(number['temperature']) AS temperature_min,
       max(number['temperature']) AS temperature_max,
       avg(number['cloudCover']) AS cloud_cover_avg,
       min(number['cloudCover']) AS cloud_cover_min,
       max(number['cloudCover']) AS cloud_cover_max,
       avg(number['dewPoint']) AS dew_point_avg,
       min(number['dewPoint']) AS dew_point_min,
       max(number['dewPoint']) AS dew_point_max,
       avg(number['humidity']) AS humidity_avg,
       min(number['humidity']) AS humidity_min,
       max(number['humidity']) AS humidity_max,
       avg(number['pressure']) AS pressure_avg,
       min(number['pressure']) AS pressure_min,
       max(number['pressure']) AS pressure_max,
       avg(number['uvIndex']) AS uv_index_avg,
       min(number['uvIndex']) AS uv_index_min,
       max(number['uvIndex']) AS uv_index_max,
       avg(number['precipProbability']) AS precipitation_probability_avg,
       min(number['precipProbability']) AS precipitation_probability_min,
       max(number['precipProbability']) AS precipitation_probability_max,
       avg(number['precipIntensity']) AS precipitation_intensity_avg,
       min(number['precipIntensity']) AS precipitation_intensity_min,
       max(number['precipIntensity']) AS precipitation_intensity_max
FROM numbers
GROUP BY ALL
