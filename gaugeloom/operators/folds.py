"""Cross-validation folds over a station's days, computed from day indices.

Days are indexed from 0 in date order. A fold's test set is [test_start, test_end). Of the remaining days
before used_end, the last n_validate form the validation set and the rest form the training set.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from gaugeloom.domain import DAYS_PER_YEAR

# Number of initial expanding-window splits to skip, because they have too little history to be worth scoring.
SKIPPED_SPLITS = 5


def _fold_struct_sql(
    fold: str, test_start: str, n_test: str, used_end: str, n_validate: str
) -> str:
    fields = {
        "fold": fold,
        "test_start": test_start,
        "test_end": f"{test_start} + {n_test}",
        "used_end": used_end,
        "n_validate": n_validate,
    }
    return f"named_struct({', '.join(f'{name!r}, int({value})' for name, value in fields.items())})"


def yearly_splits(n_days: str) -> str:
    """Build SQL for the number of splits that makes each about a year long."""
    return f"int(rint({n_days} / {DAYS_PER_YEAR}))"


def expanding_folds(
    n_days: str, n_splits: str, n_skipped: str = str(SKIPPED_SPLITS)
) -> str:
    """Build a SQL array of expanding-window folds: equal test blocks at the end, each trained only on earlier days."""
    n_test = f"({n_days} DIV ({n_splits} + 1))"
    test_start = f"{n_days} - ({n_splits} - split + 1) * {n_test}"
    fold = _fold_struct_sql(
        f"split - {n_skipped}", test_start, n_test, f"{test_start} + {n_test}", n_test
    )
    return f"transform(filter(sequence(0, {n_splits}), split -> split > {n_skipped}), split -> {fold})"


def contiguous_folds(n_days: str, n_splits: str) -> str:
    """Build a SQL array of contiguous k-fold splits, empty if n_splits is less than 2.

    The first (n_days mod n_splits) folds have one extra test day.
    """
    size = f"({n_days} DIV {n_splits})"
    remainder = f"({n_days} % {n_splits})"
    n_test = f"({size} + int(split <= {remainder}))"
    fold = _fold_struct_sql(
        "split",
        f"(split - 1) * {size} + least(split - 1, {remainder})",
        n_test,
        n_days,
        n_test,
    )
    return f"transform(filter(sequence(0, {n_splits}), split -> split > 0 AND {n_splits} > 1), split -> {fold})"


def block_of_day(day_no: str, n_days: str, n_blocks: int) -> str:
    """Build SQL for a day's zero-based contiguous block index. The first (n_days mod n_blocks) blocks are longer."""
    size = f"({n_days} DIV {n_blocks})"
    remainder = f"({n_days} % {n_blocks})"
    in_longer_block = f"{day_no} < {remainder} * ({size} + 1)"
    return f"int(if({in_longer_block}, {day_no} DIV ({size} + 1), ({day_no} - {remainder}) DIV {size}))"


def usable_folds(splits: str, max_train_size: str) -> str:
    """Build SQL to keep the splits that have test and training days, using at most `max_train_size` non-test days."""
    n_non_test = (
        f"least(split.used_end - split.test_end + split.test_start, {max_train_size})"
    )
    return f"filter({splits}, split -> split.test_end > split.test_start AND {n_non_test} > split.n_validate)"


def holdout_size(n_days: str, test_share: float) -> str:
    """Build SQL for the number of trailing test days in a chronological hold-out split."""
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    return f"ceil({n_days} * {test_share:.9f})"


def holdout_fold(n_days: str, test_share: float) -> str:
    """Build SQL for the single fold of a chronological hold-out split, which has no validation days."""
    n_test = holdout_size(n_days, test_share)
    return _fold_struct_sql("1", f"{n_days} - {n_test}", n_test, n_days, "0")


def with_day_numbers(daily_df: DataFrame) -> DataFrame:
    """Add the zero-based day index `day_no` and the station's day count `n_days`."""
    window_sql = "PARTITION BY station_id ORDER BY measured_on"
    return daily_df.selectExpr(
        "*",
        f"row_number() OVER ({window_sql}) - 1 AS day_no",
        f"count(*) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_days",
    )


def fold_indices(
    fold: dict[str, int | None],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of a fold's training, validation and test days.

    If `shuffle_seed` is set, test days are sampled randomly and set sizes are unchanged. If `max_train_size` is set,
    only that many of the latest non-test days are used for training and validation.
    """
    indices = np.arange(fold["used_end"])
    seed = fold.get("shuffle_seed")
    split_order = (
        indices if seed is None else np.random.default_rng(seed).permutation(indices)
    )
    test_indices = np.sort(split_order[fold["test_start"] : fold["test_end"]])
    non_test_indices = np.delete(indices, test_indices)[
        -(fold.get("max_train_size") or len(indices)) :
    ]
    n_train = max(len(non_test_indices) - fold["n_validate"], 0)
    return non_test_indices[:n_train], non_test_indices[n_train:], test_indices
