-- Level and change on every study day but the first, for the stations with a level in the study period.
-- uses: station_days, station_availability
WITH calendar AS (
    SELECT station_id, archive, body_id, DATE '2010-01-01' + CAST(unnest(range(2922)) AS INTEGER) AS measured_on
    FROM stations SEMI JOIN station_availability USING (station_id)
)
SELECT station_id, measured_on, archive, body_id, level,
       level - lag(level) OVER (PARTITION BY station_id ORDER BY measured_on) AS level_diff
FROM calendar LEFT JOIN station_days USING (station_id, measured_on)
QUALIFY measured_on > DATE '2010-01-01'
