-- The days of every model's last fold.
-- uses: stored_days
SELECT * EXCLUDE (n_features)
FROM stored_days
QUALIFY fold = max(fold) OVER (PARTITION BY run_id, station_id, ml_type, horizon, method)
