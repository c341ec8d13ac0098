-- Each test day's most likely label under Gaussian naive Bayes.
-- uses: model_cells
WITH smoothing AS (
    SELECT station_id, 1e-9 * coalesce(nullif(max(spread), 0), 1) AS extra
    FROM (SELECT station_id, feature_no, var_pop(x) AS spread FROM model_cells WHERE NOT is_test GROUP BY ALL)
    GROUP BY station_id
), normals AS (
    SELECT station_id, label AS candidate, feature_no, count(*) AS n, avg(x) AS centre,
           var_pop(x) + max(extra) AS spread
    FROM model_cells JOIN smoothing USING (station_id)
    WHERE NOT is_test
    GROUP BY ALL
), scores AS (
    SELECT station_id, measured_on, label, candidate,
           ln(max(n)) - sum(ln(spread) + (x - centre) ^ 2 / spread) / 2 AS score
    FROM model_cells JOIN normals USING (station_id, feature_no)
    WHERE is_test
    GROUP BY ALL
)
SELECT station_id, measured_on, label AS actual, first(candidate ORDER BY score DESC, candidate) AS predicted
FROM scores
GROUP BY ALL
