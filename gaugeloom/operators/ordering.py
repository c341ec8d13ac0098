"""Compute global row numbers and ranks without moving the table into a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    dense_rank,
    desc,
    expr,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
)

from gaugeloom.session import checkpoint, local_table, task_count


def with_global_rank(
    frame: DataFrame, score_col: str, ties: Sequence[str], n_ranges: int | None = None
) -> DataFrame:
    """Add `pos`, the 1-based row number by descending score and then ascending `ties`, and the dense `score_rank`.

    Rows are range-partitioned, numbered within each partition, then offset by the preceding partitions' sizes. Equal
    scores can span partitions, so a very common score does not cause skew.
    The result is sorted across and within partitions. NaN ranks first and null last.
    """
    spark = frame.sparkSession
    order = [desc(score_col), *ties]
    n_ranges = n_ranges or task_count(spark)
    partitioned = frame.repartitionByRange(n_ranges, *order).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = partitioned.repartitionById(n_ranges, "range_no")
    window = Window.partitionBy("range_no")
    ranked = partitioned.withColumn("pos", row_number().over(window.orderBy(*order)))
    # Range boundaries are sampled, so checkpoint to ensure the offsets and the result use the same partitions.
    ranked = checkpoint(
        ranked.withColumn("score_rank", dense_rank().over(window.orderBy(order[0])))
    )
    range_stats = ranked.groupBy("range_no").agg(
        count("*"),
        F.max("score_rank"),
        min_by(score_col, "pos"),
        max_by(score_col, "pos"),
    )
    schema = "range_no int, rows_before bigint, scores_before bigint"
    offsets = local_table(spark, _range_offsets(sorted(range_stats.collect())), schema)
    return ranked.join(broadcast(offsets), "range_no").select(
        *frame.columns,
        expr("rows_before + pos AS pos"),
        expr("scores_before + score_rank AS score_rank"),
    )


def _range_offsets(range_stats: list[Row]) -> Iterator[tuple[int, int, int]]:
    """Yield each non-empty range's id and its counts of preceding rows and distinct higher scores, in order."""
    n_rows = n_scores = 0
    previous_score = None
    for range_no, size, n_distinct, first_score, last_score in range_stats:
        are_both_nan = first_score != first_score and previous_score != previous_score
        if n_rows and (first_score == previous_score or are_both_nan):
            n_scores -= 1
        yield range_no, n_rows, n_scores
        n_rows = n_rows + size
        n_scores = n_scores + n_distinct
        previous_score = last_score
