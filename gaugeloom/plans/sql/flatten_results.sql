-- The stored folds as a flat table.
-- uses: stored_folds
SELECT run_id, station_id, ml_type, horizon, method, fold, r2, fit_seconds, predict_seconds,
       CAST(len(y_test) AS INTEGER) AS n_test, n_features
FROM stored_folds
