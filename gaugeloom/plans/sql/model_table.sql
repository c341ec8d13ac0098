-- Twelve hand-picked features with targets and an ordered hold-out split.
-- uses: recent_days, quantile_classes
WITH days AS (
    SELECT station_id, measured_on, [
               precipitation, snow_accumulation, temperature_avg, cloud_cover_avg, (rain[1] + rain[2]) / 2,
               (rain[1] + rain[2] + rain[3]) / 3, (rain[1] + rain[2] + rain[3] + rain[4]) / 4,
               (cloud[1] + cloud[2] + cloud[3] + cloud[4]) / 4, snow[10], changes[4], changes[5], changes[6]
           ] AS features, level_diff, label
    FROM recent_days JOIN quantile_classes USING (station_id, measured_on)
)
SELECT *, row_number() OVER (station ORDER BY measured_on DESC) <= ceil(count(*) OVER station / 4) AS is_test
FROM days
WHERE list_count(features) = 12
WINDOW station AS (PARTITION BY station_id)
QUALIFY count(*) OVER station >= 365
