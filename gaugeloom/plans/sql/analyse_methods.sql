-- Score mean and spread per method and horizon, with each method's mean times.
-- uses: stored_folds
WITH scored AS (SELECT * FROM stored_folds WHERE r2 IS NOT NULL)
SELECT *
FROM (SELECT run_id, ml_type, method, horizon, count(*) AS n_scores, avg(r2) AS r2_mean, stddev_samp(r2) AS r2_sd
      FROM scored GROUP BY ALL)
JOIN (SELECT run_id, ml_type, method, avg(fit_seconds) AS fit_seconds, avg(predict_seconds) AS predict_seconds
      FROM scored GROUP BY ALL) USING (run_id, ml_type, method)
