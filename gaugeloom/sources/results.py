"""Nested experiment results: sensors > types > horizons > methods > folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.functions.json_text import is_valid_json, parse_json_strict
from gaugeloom.operators.keyed import (
    evaluate_once,
    filter_allowed_values,
    repartition_small_scan,
)
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.tables import read_table, get_table_folder

FOLD_KEY = ["run_id", "station_id", "ml_type", "horizon", "method", "fold"]

# Per-fold arrays indexed by test day: predicted and true change (or class), true level, and class midpoints.
DAILY_ARRAYS = ("y_pred", "y_test", "ya_test", "y_pred_reg", "y_test_reg")

_MODELLED_FOLDS = "try_cast(map_keys(map_filter(cv, (_, fold) -> fold.modelling IS NOT NULL)) AS array<int>)"


def results_schema(arrays: Sequence[str]) -> str:
    """Build the DDL schema of a result document. Daily arrays not listed in `arrays` are skipped during parsing."""
    selection_field = "feature_selection: struct<selected: array<string>>"
    array_fields = "".join(f", {name}: array<double>" for name in arrays)
    modelling_field = f"modelling: struct<modelling_time: double, predicting_time: double{array_fields}>"
    method_type = f"struct<{selection_field}, cv: map<string, struct<{modelling_field}, evaluation: struct<r2_score: double>>>>"
    horizon_type = f"struct<{selection_field}, methods: map<string, {method_type}>>"
    return f"struct<sensors: map<string, struct<types: map<string, struct<horizons: map<string, {horizon_type}>>>>>>"


def results_folder(spark: SparkSession, data_dir: str) -> Folder:
    """Return the experiment_runs table folder, falling back to an experiment run's JSON results folder."""
    folder = Folder(spark, str(data_dir))
    table_folder = get_table_folder(folder, "experiment_runs")
    return table_folder if table_folder.exists() else (folder / "results").as_json()


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (run_id, results_json) from `results_folder`.

    A JSON folder can hold several experiments per run, so its rows also have `pos`, the experiment's index in the run.
    """
    source = results_folder(spark, data_dir)
    if source.file_format == "parquet":
        runs = read_table(spark, data_dir, "experiment_runs")
        return repartition_small_scan(
            runs.filter("results_json IS NOT NULL").select("run_id", "results_json"),
            "run_id",
        )
    documents = spark.read.text(source.path)
    return documents.selectExpr(
        "inline(array(from_json(value, 'run_id bigint, pos int')))",
        "value AS results_json",
    )


def resolve_key_columns(df: DataFrame, keys: Sequence[str] = FOLD_KEY) -> list[str]:
    """Return `keys`, inserting `pos` after the leading run_id if the DataFrame has that column."""
    return [keys[0], *(["pos"] if "pos" in df.columns else []), *keys[1:]]


def parse_results(runs: DataFrame, arrays: Sequence[str] = DAILY_ARRAYS) -> DataFrame:
    """Parse results_json into `document` with the given daily arrays, keeping the raw text only if parsing fails."""
    parsed = evaluate_once(
        runs, "document", parse_json_strict("results_json", results_schema(arrays))
    )
    return parsed.selectExpr(
        "* EXCEPT (results_json)",
        "if(document IS NULL, results_json, NULL) AS results_json",
    )


def unreadable_results(parsed: DataFrame) -> DataFrame:
    """Return the results with malformed JSON, excluding valid JSON that does not match the schema."""
    return parsed.filter(
        f"results_json IS NOT NULL AND NOT {is_valid_json('results_json')}"
    ).drop("document")


def parse_stored_folds(
    runs: DataFrame, arrays: Sequence[str] = DAILY_ARRAYS, **filters: Sequence
) -> DataFrame:
    """Parse each run's results_json into one row per fold; see `explode_folds`."""
    return explode_folds(parse_results(runs, arrays), arrays, **filters)


def explode_folds(
    parsed: DataFrame,
    arrays: Sequence[str] = DAILY_ARRAYS,
    sensors: Sequence[int | str] = (),
    horizons: Sequence[int] = (),
    methods: Sequence[str] = (),
) -> DataFrame:
    """Return one row per fold, with r2, timings, n_features and the given daily arrays. Missing fields are null.

    `last_fold` is the model's highest fold with predictions. `sensors`, `horizons` and `methods` restrict the output
    to the listed values; an empty list applies no filter.
    """
    run_keys = resolve_key_columns(parsed, FOLD_KEY[:1])
    horizon_keys = resolve_key_columns(parsed, FOLD_KEY[:4])
    folds = (
        parsed.selectExpr(*run_keys, "explode(document.sensors) AS (code, sensor)")
        .selectExpr(
            *run_keys,
            "try_cast(code AS bigint) AS station_id",
            "explode(sensor.types) AS (ml_type, of_type)",
        )
        .selectExpr(
            *horizon_keys[:-1], "explode(of_type.horizons) AS (days, of_horizon)"
        )
        .selectExpr(
            *horizon_keys[:-1],
            "try_cast(days AS int) AS horizon",
            "array_size(of_horizon.feature_selection.selected) AS n_shared",
            "of_horizon.methods",
        )
        .selectExpr(
            *horizon_keys, "n_shared", "explode(methods) AS (method, of_method)"
        )
        .selectExpr(
            "*",
            "coalesce(array_size(of_method.feature_selection.selected), n_shared) AS n_features",
        )
        .selectExpr(*horizon_keys, "method", "n_features", "of_method.cv")
        .selectExpr("*", f"array_max({_MODELLED_FOLDS}) AS last_fold")
        .selectExpr("* EXCEPT (cv)", "explode(cv) AS (number, entry)")
        .selectExpr(
            *horizon_keys,
            "method",
            "try_cast(number AS int) AS fold",
            "entry.evaluation.r2_score AS r2",
            "entry.modelling.modelling_time AS fit_seconds",
            "entry.modelling.predicting_time AS predict_seconds",
            "n_features",
            "last_fold",
            *(f"entry.modelling.{name}" for name in arrays),
        )
    )
    return filter_allowed_values(
        folds,
        station_id=[int(sensor) for sensor in sensors],
        horizon=horizons,
        method=methods,
    )


def with_modelled_changes(folds: DataFrame) -> DataFrame:
    """Keep the folds with predictions and add change_true and change_pred, using bin midpoints for classifiers."""
    return folds.filter("y_test IS NOT NULL").selectExpr(
        "*",
        "if(ml_type = 'cls', y_test_reg, y_test) AS change_true",
        "if(ml_type = 'cls', y_pred_reg, y_pred) AS change_pred",
    )
