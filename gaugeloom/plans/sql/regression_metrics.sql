-- Errors and adjusted r2 of every stored fold.
-- uses: stored_days
WITH folds AS (
    SELECT run_id, station_id, ml_type, horizon, method, fold, n_features AS p, CAST(count(*) AS INTEGER) AS n,
           avg((change_true - change_pred) ^ 2) AS mse,
           if(min(change_true) < max(change_true), var_pop(change_true), NULL) AS spread
    FROM stored_days
    GROUP BY ALL
)
SELECT * EXCLUDE (p, spread), sqrt(mse) AS rmse,
       if(n > p, 1 - mse / spread - (p - 1) / (n - p) * mse / spread, NULL) AS r2_adjusted
FROM folds
