-- All stored scores in one order, best first.
-- uses: stored_folds
SELECT run_id, station_id, ml_type, horizon, method, fold, r2,
       row_number() OVER (ORDER BY r2 DESC, run_id, station_id, ml_type, horizon, method, fold) AS pos,
       dense_rank() OVER (ORDER BY r2 DESC) AS score_rank
FROM stored_folds
WHERE r2 IS NOT NULL
