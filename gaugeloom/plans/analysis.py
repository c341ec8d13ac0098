"""Summarise and rescore stored experiment results.

`data_dir` holds an experiment_runs table, or is the `out` folder of an experiment job. The keywords `sensors`,
`horizons` and `methods` filter to the listed values. Results that are not valid JSON produce no rows; jobs that take
`out` write them to `unreadable_results`. Results from a folder have an extra key column, `pos`, which distinguishes
the experiments of one configuration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr, stddev_samp

from gaugeloom.functions import metrics
from gaugeloom.operators.keyed import distribute
from gaugeloom.operators.ordering import with_global_rank
from gaugeloom.session import (
    checkpoint,
    claim_output_folder,
    output_folder,
    run_concurrently,
)
from gaugeloom.sources.results import (
    DAILY_ARRAYS,
    explode_folds,
    resolve_key_columns,
    with_modelled_changes,
    parse_results,
    read_results,
    results_folder,
    parse_stored_folds,
    unreadable_results,
)


def flatten_results(
    spark: SparkSession, data_dir: str, *, out: str | None = None, **filters: Sequence
) -> DataFrame:
    """Flatten nested results into the `folds` and `predictions` tables, and return the written `folds` table."""
    folder = output_folder(spark, out, "flat-results")
    folds = _read_folds_and_report_errors(spark, data_dir, folder.path, filters)
    keys = resolve_key_columns(folds)
    fold_stats = folds.selectExpr(
        *keys,
        "r2",
        "fit_seconds",
        "predict_seconds",
        "array_size(y_test) AS n_test",
        "n_features",
    )
    predictions = folds.selectExpr(
        *keys, *(f"coalesce({name}, array()) AS {name}" for name in DAILY_ARRAYS)
    )
    predictions = predictions.selectExpr(
        *keys, f"posexplode(arrays_zip({', '.join(DAILY_ARRAYS)})) AS (day_no, day)"
    )
    run_concurrently(
        spark,
        lambda: (folder / "predictions").append_new(
            predictions.select(*keys, "day_no", "day.*"), [*keys, "day_no"]
        ),
        lambda: (folder / "folds").append_new(fold_stats, keys),
    )
    return (folder / "folds").read(fold_stats.schema)


def analyse_methods(
    spark: SparkSession, data_dir: str, *, out: str | None = None, **filters: Sequence
) -> DataFrame:
    """Summarise each run: mean and standard deviation of r2 per method and horizon, with mean timings per method."""
    folds = _read_scored_folds(spark, data_dir, out, filters)
    time_cols = ("fit_seconds", "predict_seconds")
    method_keys = resolve_key_columns(folds, ["run_id", "ml_type", "method"])
    window = f"OVER (PARTITION BY {', '.join(method_keys)})"
    mean_times = (
        f"try_divide(sum({name}.total) {window}, sum({name}.n) {window}) AS {name}"
        for name in time_cols
    )
    return (
        folds.groupBy(*method_keys, "horizon")
        .agg(
            count("*").alias("n_scores"),
            avg("r2").alias("r2_mean"),
            stddev_samp("r2").alias("r2_sd"),
            *(
                expr(f"struct(sum({name}) AS total, count({name}) AS n) AS {name}")
                for name in time_cols
            ),
        )
        .selectExpr(f"* EXCEPT ({', '.join(time_cols)})", *mean_times)
    )


def analyse_sensors(
    spark: SparkSession, data_dir: str, *, out: str | None = None, **filters: Sequence
) -> DataFrame:
    """Summarise each run per sensor: the mean r2 over folds for every method and horizon."""
    folds = _read_scored_folds(spark, data_dir, out, filters)
    by_model = folds.groupBy(
        *resolve_key_columns(
            folds, ["run_id", "ml_type", "station_id", "method", "horizon"]
        )
    )
    return by_model.agg(count("*").alias("n_folds"), avg("r2").alias("r2_mean"))


def rank_stored_scores(
    spark: SparkSession, data_dir: str, *, out: str | None = None, **filters: Sequence
) -> DataFrame:
    """Rank the scored folds of all runs globally by r2, best first, with consecutive positions and dense ranks.

    Tied scores are ordered by their keys and share a score_rank. Writes `ranking`, whose files hold the rows in that
    order. Since `pos` is the position in the ranking here, an experiment's position in its run becomes experiment_no.
    """
    folder = claim_output_folder(
        spark, out, "ranking", [results_folder(spark, data_dir)], **filters
    )
    folds = _read_scored_folds(spark, data_dir, folder.path, filters)
    scores = folds.select(*resolve_key_columns(folds), "r2").withColumnRenamed(
        "pos", "experiment_no"
    )
    return (folder / "ranking").write_once(
        with_global_rank(scores, "r2", ties=scores.columns[:-1])
    )


def cross_validation_averages(
    spark: SparkSession, data_dir: str, *, out: str | None = None, **filters: Sequence
) -> DataFrame:
    """Report each stored model's mean r2, MSE, RMSE and, for classifiers, macro F1 over its folds.

    The metrics are computed from the folds' predictions, not from their stored scores. Folds are weighted equally,
    and a fold with an undefined metric is excluded from that metric's mean only.
    """
    folds = _read_folds_and_report_errors(spark, data_dir, out, filters)
    model_keys = resolve_key_columns(folds)[:-1]
    scores = with_modelled_changes(folds).selectExpr(
        *model_keys,
        f"{metrics.r2('change_true', 'change_pred')} AS r2",
        f"{metrics.mean_squared_error('change_true', 'change_pred')} AS mse",
        f"if(ml_type = 'cls', {metrics.label_counts('y_test', 'y_pred')}, NULL) AS counts",
    )
    scores = scores.selectExpr(
        "*", "sqrt(mse) AS rmse", f"{metrics.macro_f1('counts')} AS f1_macro"
    )
    means = (
        avg(name).alias(f"{name}_mean") for name in ("r2", "mse", "rmse", "f1_macro")
    )
    return scores.groupBy(*model_keys).agg(count("*").alias("n_folds"), *means)


def forecast_comparison_series(
    spark: SparkSession, data_dir: str, *, out: str | None = None, **filters: Sequence
) -> DataFrame:
    """Return the daily true and predicted changes and levels for each model's last fold.

    level_pred is the level reconstructed over the model's horizon; level_cumulative is the running sum of predicted
    changes starting from the first true level, which shows drift.
    """
    last_folds = with_modelled_changes(
        _read_folds_and_report_errors(spark, data_dir, out, filters).filter(
            "fold = last_fold"
        )
    )
    keys = resolve_key_columns(last_folds)
    model_keys = keys[:-1]
    cumulative_window = f"OVER (PARTITION BY {', '.join(model_keys)} ORDER BY day_no ROWS UNBOUNDED PRECEDING)"
    return (
        distribute(
            last_folds.selectExpr(
                *keys, "change_true", "change_pred", "ya_test AS level_true"
            ),
            *model_keys,
        )
        .selectExpr(
            "*",
            f"{metrics.rebuilt_levels('level_true', 'change_pred', 'horizon')} AS level_pred",
        )
        .selectExpr(
            *keys,
            "posexplode(arrays_zip(change_true, change_pred, level_true, level_pred)) AS (day_no, day)",
        )
        .selectExpr(*model_keys, "day_no", "fold", "day.*")
        .selectExpr(
            "*",
            f"sum(if(day_no = 0, level_true, change_pred)) {cumulative_window} AS level_cumulative",
        )
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, **filters: Sequence
) -> DataFrame:
    """Compute MSE, RMSE and adjusted r2 for every stored fold. Classifiers are scored on their bin midpoints."""
    runs = read_results(spark, data_dir)
    keys = resolve_key_columns(runs)
    return (
        with_modelled_changes(parse_stored_folds(runs, **filters))
        .selectExpr(
            *keys,
            "n_features",
            "array_size(change_true) AS n",
            f"{metrics.mean_squared_error('change_true', 'change_pred')} AS mse",
            f"{metrics.r2('change_true', 'change_pred')} AS r2",
        )
        .selectExpr(
            *keys,
            "n",
            "mse",
            "sqrt(mse) AS rmse",
            f"{metrics.adjusted_r2('r2', 'n', 'n_features')} AS r2_adjusted",
        )
    )


def classification_metrics(
    spark: SparkSession, data_dir: str, **filters: Sequence
) -> DataFrame:
    """Compute accuracy and macro precision, recall and F1 for every stored classification fold."""
    runs = read_results(spark, data_dir)
    keys = [name for name in resolve_key_columns(runs) if name != "ml_type"]
    return (
        parse_stored_folds(runs, ("y_pred", "y_test"), **filters)
        .filter("ml_type = 'cls' AND y_test IS NOT NULL")
        .selectExpr(*keys, f"{metrics.label_counts('y_test', 'y_pred')} AS counts")
        .selectExpr(
            *keys,
            "size(counts) AS n_labels",
            f"{metrics.accuracy('counts')} AS accuracy",
            f"{metrics.macro_precision('counts')} AS precision_macro",
            f"{metrics.macro_recall('counts')} AS recall_macro",
            f"{metrics.macro_f1('counts')} AS f1_macro",
        )
    )


def horizon_level_scores(
    spark: SparkSession, data_dir: str, *, up_to_day: bool = False, **filters: Sequence
) -> DataFrame:
    """Score every stored fold on the water level reconstructed over its forecast horizon.

    The window of summed changes ends the day before the scored day, or includes that day if `up_to_day` is set.
    """
    level_pred_expr = metrics.rebuilt_levels(
        "ya_test", "change_pred", "horizon", up_to_day
    )
    runs = read_results(spark, data_dir)
    keys = resolve_key_columns(runs)
    return (
        with_modelled_changes(parse_stored_folds(runs, **filters))
        .filter("size(ya_test) > horizon")
        .selectExpr(*keys, "ya_test", f"{level_pred_expr} AS rebuilt")
        .selectExpr(
            *keys,
            *(
                f"{metrics.after_horizon(name, 'horizon')} AS {name}"
                for name in ("ya_test", "rebuilt")
            ),
        )
        .selectExpr(
            *keys,
            "size(ya_test) AS n_scored",
            f"{metrics.root_mean_squared_error('ya_test', 'rebuilt')} AS level_rmse",
            f"{metrics.r2('ya_test', 'rebuilt')} AS level_r2",
        )
    )


def _read_folds_and_report_errors(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    filters: dict[str, Sequence],
    arrays: Sequence[str] = DAILY_ARRAYS,
) -> DataFrame:
    """The stored folds, after writing `unreadable_results`. One pass of the parser serves both."""
    parsed = checkpoint(parse_results(read_results(spark, data_dir), arrays))
    report = output_folder(spark, out, "analysis") / "unreadable_results"
    report.append_new(
        unreadable_results(parsed), resolve_key_columns(parsed, ["run_id"])
    )
    return explode_folds(parsed, arrays, **filters)


def _read_scored_folds(
    spark: SparkSession, data_dir: str, out: str | None, filters: dict[str, Sequence]
) -> DataFrame:
    return _read_folds_and_report_errors(
        spark, data_dir, out, filters, arrays=()
    ).filter("r2 IS NOT NULL")
