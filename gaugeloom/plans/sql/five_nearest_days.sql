-- Each test day with its five nearest training days in Euclidean distance.
-- uses: model_table, scale_features
WITH days AS (SELECT * FROM model_table JOIN scale_features USING (station_id, measured_on)),
closest AS (
    SELECT station_id, test.measured_on, test.level_diff, test.label, unnest(min_by(train.measured_on,
        (round(list_distance(test.scaled, train.scaled), 9), train.measured_on), 5)) AS neighbor_day
    FROM days AS test JOIN days AS train USING (station_id)
    WHERE test.is_test AND NOT train.is_test
    GROUP BY station_id, test.measured_on, test.level_diff, test.label
)
SELECT c.*, d.level_diff AS neighbor_change, d.label AS neighbor_label
FROM closest AS c JOIN days AS d ON d.station_id = c.station_id AND d.measured_on = c.neighbor_day
