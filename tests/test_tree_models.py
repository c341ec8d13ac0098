import numpy as np

from gaugeloom.estimators.methods import Method
from gaugeloom.functions import draws
from gaugeloom.operators import tree_models
from tests.support import day, plan_of, rows


def test_numpy_poisson_counts_match_spark_sql(spark):
    hashed_df = spark.range(-1, 5000).selectExpr(
        "if(id < 1, id, xxhash64(id)) AS hashed"
    )
    hashes, expected = np.array(
        rows(hashed_df.selectExpr("hashed", f"{draws.poisson('hashed')} AS n"))
    ).T
    assert draws.poisson_counts(hashes).tolist() == expected.tolist()


def test_resampling_plan_has_no_interpreted_lambdas(spark):
    schema = "station_id bigint, measured_on date, features array<double>, actual int, is_test boolean"
    daily_df = spark.createDataFrame(
        [(1, day(n), [float(n % 3)], n % 3, n >= 60) for n in range(66)], schema
    )
    model = Method("forest", "cls").factory()()
    trees_df = tree_models.grow_trees(daily_df, model)
    assert rows(tree_models.predictions(trees_df, model)) == [
        (1, day(n), n % 3, n % 3) for n in range(60, 66)
    ]
    assert "lambda" not in plan_of(trees_df)


def test_numpy_xxhash64_range_matches_spark_sql(spark):
    hashed_df = spark.range(-2, 3).selectExpr(
        "xxhash64(id) AS start", "transform(sequence(0, 999), n -> xxhash64(id, n))"
    )
    seeds, expected = zip(*hashed_df.collect())
    assert draws.xxhash64_range(np.array(seeds), 1000).tolist() == list(expected)
