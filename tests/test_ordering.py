from pathlib import Path
from random import Random

import pandas as pd
import pytest

from gaugeloom.operators.ordering import with_global_rank
from gaugeloom.plans import analysis
from tests.support import rows


@pytest.mark.parametrize("n_ranges", [1, 7, 40])
def test_row_numbers_and_dense_ranks_are_gapless_when_ties_span_partitions(
    spark, n_ranges
):
    rng = Random(n_ranges)
    names = ["Z", "a", "é", "\uffff", "\U0001f600"]
    data = [
        (rng.choice([0.0, -0.0, round(rng.gauss(), 1)]), rng.choice(names), n)
        for n in range(2000)
    ]
    ranked_df = with_global_rank(
        spark.createDataFrame(data, ["score", "name", "n"]),
        "score",
        ["name", "n"],
        n_ranges,
    )
    sorted_rows = sorted(data, key=lambda row: (-row[0], *row[1:]))
    scores = sorted({score for score, *_ in data}, reverse=True)
    expected = [
        (*row, pos, scores.index(row[0]) + 1)
        for pos, row in enumerate(sorted_rows, start=1)
    ]
    assert repr(list(map(tuple, ranked_df.collect()))) == repr(expected)
    partition_sizes = (
        ranked_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 2 * len(data) / n_ranges


def test_nan_ranks_first_and_null_last_across_empty_partitions(spark):
    data = list(enumerate([None, float("nan"), 1.0, None, float("nan")]))
    ranked_df = with_global_rank(
        spark.createDataFrame(data, "n int, score double"), "score", ["n"], 20
    )
    assert rows(ranked_df, "pos", "n", "score_rank") == [
        (1, 1, 1),
        (2, 4, 1),
        (3, 2, 2),
        (4, 0, 3),
        (5, 3, 3),
    ]


def test_ranking_is_written_in_order_and_rejects_rerun_with_changed_params(
    spark, odd_dir, out
):
    n_rows = analysis.rank_stored_scores(spark, odd_dir, out=out).count()
    files = sorted(Path(out, "ranking").glob("part-*"))
    assert len(files) > 1 and list(
        pd.concat(map(pd.read_parquet, files))["pos"]
    ) == list(range(1, n_rows + 1))
    assert rows(spark.read.parquet(f"{out}/unreadable_results"), "run_id") == [
        (2,),
        (3,),
        (5,),
    ]
    with pytest.raises(ValueError, match="differ in methods"):
        analysis.rank_stored_scores(spark, odd_dir, out=out, methods=["linear"])
