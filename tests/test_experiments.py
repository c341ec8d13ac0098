import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from gaugeloom import Scope
from gaugeloom.plans import analysis
from tests import brute_force as brute
from tests.odd_tables import WELL, config
from tests.support import rows

# Train, validation and test slices for each fold over the feature grid's 2,882 days.
FOLDS = {
    fold: (slice(0, start - 320), slice(start - 320, start), slice(start, start + 320))
    for fold, start in ((1, 1922), (2, 2242), (3, 2562))
}
SINGLE_WELL_SCOPE = Scope("ground", stations=[WELL], measures=["precipitation"])


def documents(folder):
    return [
        json.loads(line)
        for path in Path(folder).glob("part-*")
        for line in path.read_text().splitlines()
    ]


def compute_reference_fits(features, y, scores, k, predictors, vote=False):
    """Yield (horizon, method, fold, n_train, n_neighbors, actual, predicted) for one station's k-best experiment."""
    for horizon in range(1, 6):
        x = features[brute.k_best(scores, horizon, k)[0]].to_numpy()
        for fold, (train, validation, test) in FOLDS.items():
            for method, predict in predictors.items():
                yield horizon, method, fold, train.stop, None, y[test], predict(
                    x[train], y[train], x[test]
                )
            x_scaled = np.ascontiguousarray(brute.scaled(x))
            best_k = brute.score_neighbor_counts(
                x_scaled[validation], y[validation], vote
            )[1]
            yield horizon, "knn", fold, train.stop, best_k, y[test], brute.knn(
                x_scaled[train], y[train], x_scaled[test], best_k, vote
            )


def choice(name, extra_fields=(), **params):
    return {"name": name, "params": params, **dict(extra_fields)}


def test_analysis_filters_and_reports_unreadable_runs(spark, odd_dir, out):
    summary_df = analysis.analyse_sensors(
        spark, odd_dir, sensors=["7"], horizons=[3], methods=["linear"], out=out
    )
    assert rows(summary_df) == [(1, "reg", 7, "linear", 3, 2, -0.25)]
    assert rows(spark.read.parquet(f"{out}/unreadable_results"), "run_id") == [
        (2,),
        (3,),
        (5,),
    ]
