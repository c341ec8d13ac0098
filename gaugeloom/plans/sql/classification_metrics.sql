-- Accuracy and macro scores of every stored classification fold.
-- uses: stored_folds
WITH labels AS (
    SELECT *, unnest(list_distinct(y_test || y_pred)) AS label FROM stored_folds WHERE ml_type = 'cls'
), counts AS (
    SELECT run_id, station_id, horizon, method, fold, label, count(*) FILTER (truth = label) AS n_true,
           count(*) FILTER (guess = label) AS n_guessed, count(*) FILTER (truth = label AND guess = label) AS hits
    FROM (SELECT *, unnest(y_test) AS truth, unnest(y_pred) AS guess FROM labels)
    GROUP BY ALL
)
SELECT run_id, station_id, horizon, method, fold, CAST(count(*) AS INTEGER) AS n_labels,
       sum(hits) / sum(n_true) AS accuracy, avg(hits / greatest(n_guessed, 1)) AS precision_macro,
       avg(hits / greatest(n_true, 1)) AS recall_macro, avg(2 * hits / (n_guessed + n_true)) AS f1_macro
FROM counts
GROUP BY ALL
