-- One row per test day of every stored fold, with the levels rebuilt from its predictions.
-- uses: stored_folds
SELECT run_id, station_id, ml_type, horizon, method, fold, n_features, CAST(t AS INTEGER) AS day_no,
       truths[t + 1] AS change_true, guesses[t + 1] AS change_pred, levels[t + 1] AS level_true,
       if(t >= horizon, levels[t - horizon + 1] + list_sum(guesses[t - horizon + 1:t]), NULL) AS level_pred,
       levels[1] + coalesce(list_sum(guesses[2:t + 1]), 0) AS level_cumulative
FROM (SELECT *, unnest(range(len(levels))) AS t FROM stored_folds)
