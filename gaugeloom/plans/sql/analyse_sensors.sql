-- The mean score per sensor, method and horizon.
-- uses: stored_folds
SELECT run_id, ml_type, station_id, method, horizon, count(*) AS n_folds, avg(r2) AS r2_mean
FROM stored_folds
WHERE r2 IS NOT NULL
GROUP BY ALL
