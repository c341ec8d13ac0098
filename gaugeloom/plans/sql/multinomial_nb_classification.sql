-- Each test day's most likely label under multinomial naive Bayes.
-- uses: model_cells
WITH shares AS (
    SELECT station_id, label AS candidate, feature_no, count(*) AS n,
           (sum(scaled) + 1) / (sum(sum(scaled)) OVER (PARTITION BY station_id, label) + 12) AS probability
    FROM model_cells
    WHERE NOT is_test
    GROUP BY station_id, label, feature_no
), scores AS (
    SELECT station_id, measured_on, label, candidate, ln(max(n)) + sum(scaled * ln(probability)) AS score
    FROM model_cells JOIN shares USING (station_id, feature_no)
    WHERE is_test
    GROUP BY ALL
)
SELECT station_id, measured_on, label AS actual, first(candidate ORDER BY score DESC, candidate) AS predicted
FROM scores
GROUP BY ALL
