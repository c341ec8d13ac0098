import pyarrow.compute as pc
from pyspark.sql import functions as F

from gaugeloom.llm.components import connected_components
from gaugeloom.llm.frames import with_kernel_columns, with_key_totals
from gaugeloom.operators import keyed
from tests.support import rows


def test_kernel_is_evaluated_once_when_filtered_and_preserves_other_columns(spark):
    df = spark.createDataFrame(
        [("ab", 1, "x"), (None, 2, "y")], "text string, `a.b` int, SIZE string"
    )
    actual_df = with_kernel_columns(
        df, "size int", lambda: lambda texts: {"size": pc.binary_length(texts)}
    )
    assert actual_df.columns == ["text", "a.b", "size"]
    assert rows(actual_df) == [(None, 2, 0), ("ab", 1, 2)]
    plan = actual_df.filter("size > 0")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_key_totals_salt_hot_keys_when_too_large_to_broadcast(spark, monkeypatch):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id DIV 3) AS key", "id")
    expected = rows(with_key_totals(df, "key", F.min("id").alias("first")))
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 0)
    salted_df = with_key_totals(df, "key", F.min("id").alias("first"))
    assert rows(salted_df) == expected and expected[0] == (-1, 0, 1000, 0)
    assert "salt" in salted_df._jdf.queryExecution().optimizedPlan().toString()


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = [(7 * step) % 41 for step in range(41)]
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
        (1, 8),
        (8, 1),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    assert rows(actual_df) == [
        *((node, 0) for node in range(1, 41)),
        *((node, 100) for node in range(101, 200)),
    ]
