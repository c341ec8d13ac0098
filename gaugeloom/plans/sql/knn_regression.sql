-- The mean change of each test day's five nearest training days.
-- uses: five_nearest_days
SELECT station_id, measured_on, level_diff AS actual, avg(neighbor_change) AS predicted
FROM five_nearest_days GROUP BY ALL
