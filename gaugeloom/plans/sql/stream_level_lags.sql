-- Every day's level with its change and the changes of twelve earlier days.
-- uses: station_days
WITH changes AS (
    SELECT d.station_id, d.measured_on, d.level, d.level - p.level AS level_diff
    FROM station_days AS d
    LEFT JOIN station_days AS p ON p.station_id = d.station_id AND p.measured_on = d.measured_on - 1
    WHERE d.level IS NOT NULL
)
SELECT d.station_id, d.measured_on, d.level, d.level_diff, list(p.level_diff ORDER BY shift) AS change_lags
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 15, 20]) AS shift FROM changes) AS d
LEFT JOIN changes AS p ON p.station_id = d.station_id AND p.measured_on = d.measured_on - shift
GROUP BY ALL
