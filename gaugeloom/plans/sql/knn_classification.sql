-- The most frequent label among each test day's five nearest training days.
-- uses: five_nearest_days
SELECT station_id, measured_on, label AS actual, first(neighbor_label ORDER BY votes DESC, neighbor_label) AS predicted
FROM (SELECT station_id, measured_on, label, neighbor_label, count(*) AS votes FROM five_nearest_days GROUP BY ALL)
GROUP BY ALL
