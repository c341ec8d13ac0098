-- How well every stored fold's rebuilt levels match the true ones.
-- uses: stored_days
SELECT run_id, station_id, ml_type, horizon, method, fold, CAST(count(*) AS INTEGER) AS n_scored,
       sqrt(avg((level_true - level_pred) ^ 2)) AS level_rmse,
       if(min(level_true) < max(level_true), 1 - avg((level_true - level_pred) ^ 2) / var_pop(level_true),
           NULL) AS level_r2
FROM stored_days
WHERE day_no >= horizon
GROUP BY ALL
