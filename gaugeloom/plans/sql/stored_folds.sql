-- One row per fold of the nested results.
WITH sensors AS (
    SELECT run_id, unnest(json_keys(doc -> 'sensors')) AS code, unnest(doc -> '$.sensors.*') AS part
    FROM (SELECT run_id, try_cast(results_json AS JSON) AS doc FROM experiment_runs)
), types AS (
    SELECT * EXCLUDE (part), unnest(json_keys(part -> 'types')) AS ml_type, unnest(part -> '$.types.*') AS part
    FROM sensors
), horizons AS (
    SELECT * EXCLUDE (part), unnest(json_keys(part -> 'horizons')) AS h, unnest(part -> '$.horizons.*') AS part
    FROM types
), methods AS (
    SELECT * EXCLUDE (part), json_array_length(part -> '$.feature_selection.selected') AS n_shared,
           unnest(json_keys(part -> 'methods')) AS method, unnest(part -> '$.methods.*') AS part
    FROM horizons
), folds AS (
    SELECT * EXCLUDE (part), coalesce(json_array_length(part -> '$.feature_selection.selected'),
           n_shared) AS n_features,
           unnest(json_keys(part -> 'cv')) AS k, unnest(part -> '$.cv.*') AS part
    FROM methods
)
SELECT run_id, CAST(code AS BIGINT) AS station_id, ml_type, CAST(h AS INTEGER) AS horizon, method,
       CAST(k AS INTEGER) AS fold, CAST(n_features AS INTEGER) AS n_features,
       CAST(part ->> '$.evaluation.r2_score' AS DOUBLE) AS r2,
       CAST(part ->> '$.modelling.modelling_time' AS DOUBLE) AS fit_seconds,
       CAST(part ->> '$.modelling.predicting_time' AS DOUBLE) AS predict_seconds,
       CAST(part -> '$.modelling.y_test' AS DOUBLE[]) AS y_test,
       CAST(part -> '$.modelling.y_pred' AS DOUBLE[]) AS y_pred,
       CAST(part -> '$.modelling.ya_test' AS DOUBLE[]) AS levels,
       if(ml_type = 'cls', CAST(part -> '$.modelling.y_test_reg' AS DOUBLE[]), y_test) AS truths,
       if(ml_type = 'cls', CAST(part -> '$.modelling.y_pred_reg' AS DOUBLE[]), y_pred) AS guesses
FROM folds
