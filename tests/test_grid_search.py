import json

import numpy as np
import pytest

from gaugeloom.estimators.methods import Method
from gaugeloom.operators.model_table import grid_search
from tests import brute_force as brute
from tests.support import day, plan_of, rows


def test_grid_search_does_not_replicate_station_rows_per_fit(spark):
    x = np.random.default_rng(4).random((61, 3))
    method = Method("tree")
    y = x[:, 0] + x[:, 1] ** 2
    folds = np.array_split(np.arange(61), 3)
    records = [
        (1, day(i), features, float(y[i]), False)
        for i, features in enumerate(x.tolist())
    ]
    df = spark.createDataFrame(
        records, ["station_id", "measured_on", "features", "level_diff", "is_test"]
    )

    def score_fold(params, fold):
        model = method.factory()(**params).fit(
            np.delete(x, fold, axis=0), np.delete(y, fold)
        )
        return brute.r2(y[fold], model.predict(x[fold]))

    actual = grid_search(df, method, None)
    expected = {
        json.dumps(params): np.mean([score_fold(params, fold) for fold in folds])
        for params in method.candidates()
    }
    assert dict(rows(actual, "settings", "mean_score")) == pytest.approx(
        expected, rel=1e-9
    )
    assert "Generate" not in plan_of(actual)
