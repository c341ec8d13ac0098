-- The mean of every metric over the folds of each stored model.
-- uses: stored_days, classification_metrics
WITH folds AS (
    SELECT run_id, station_id, ml_type, horizon, method, fold, avg((change_true - change_pred) ^ 2) AS mse,
           if(min(change_true) < max(change_true), var_pop(change_true), NULL) AS spread
    FROM stored_days
    GROUP BY ALL
)
SELECT run_id, station_id, ml_type, horizon, method, count(*) AS n_folds, avg(1 - mse / spread) AS r2_mean,
       avg(mse) AS mse_mean, avg(sqrt(mse)) AS rmse_mean, avg(f1_macro) FILTER (ml_type = 'cls') AS f1_macro_mean
FROM folds LEFT JOIN classification_metrics USING (run_id, station_id, horizon, method, fold)
GROUP BY ALL
