"""Whiten embeddings: project them onto their principal components and scale each component to unit variance.

The embeddings are quantized to integers, so their scatter matrix is exact and independent of partitioning. Its
characteristic polynomial is then exact too, which gives the true rank and full-precision eigenvalues even when their
magnitudes differ widely; see `exact_spectrum`. That step costs O(width^4), regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, arrow_udf, expr, inline

from gaugeloom.llm import exact_spectrum
from gaugeloom.llm.frames import columns_except
from gaugeloom.operators.blocks import Step, apply_per_row
from gaugeloom.session import ship_package, task_count

# Integers are split into digits of this many bits, so that sums of their products over a batch are exact in doubles.
_DIGIT_BITS = 20
_ROW_BATCH_SIZE = 4096
_MAX_MAGNITUDE = 2**61


@dataclass(frozen=True)
class Quantizer:
    """Quantizes each entry c to the integer floor(scale * c) + offset."""

    scale: int = 64
    offset: int = 0

    def __call__(
        self, embeddings: pa.ListArray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantized valid embeddings and the validity mask. Short embeddings are zero-padded first."""
        lengths = embeddings.value_lengths().fill_null(0).to_numpy()
        padded = np.zeros((len(embeddings), lengths.max(initial=width)))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            embeddings.flatten().to_numpy(zero_copy_only=False)
        )
        is_valid = (np.abs(padded) < _MAX_MAGNITUDE / self.scale).all(axis=1) & (
            lengths <= width
        )
        is_valid &= embeddings.is_valid().to_numpy(zero_copy_only=False)
        return (
            np.floor(padded[is_valid, :width] * self.scale).astype(np.int64)
            + self.offset,
            is_valid,
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted model: the count and sums of the quantized vectors, and their principal components by descending variance.

    `axes` holds one unit vector per component, and `explained` holds the explained variance ratios.
    """

    quantizer: Quantizer
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: list[float]
    explained: list[float]


def fit_whitening(
    embeddings: DataFrame, n_components: int = 32, quantizer: Quantizer = Quantizer()
) -> Whitening:
    """Fit PCA whitening on the `embedding` column of all rows, using the population variance (divisor n).

    An embedding is skipped if it is null or has an entry that is null, non-finite, or beyond 2^61 once scaled. Short
    ones are zero-padded, and duplicate rows all count. Only directions with nonzero variance become components, so
    there may be fewer than `n_components`, and none for empty input. Repeated eigenvalues get orthogonal components.
    """
    spark = embeddings.sparkSession
    width = embeddings.agg(F.max(array_size("embedding"))).first()[0] or 0

    def compute_digit_products(batch: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
        x = _prepend_ones_column(quantizer(batch, width)[0])
        shifts = range(0, int(np.abs(x).max(initial=1)).bit_length(), _DIGIT_BITS)
        digits = {
            shift: np.sign(x) * (np.abs(x) >> shift & 2**_DIGIT_BITS - 1).astype(float)
            for shift in shifts
        }
        return (
            (left + right, digits[left].T @ digits[right])
            for left in digits
            for right in digits
        )

    gram = np.zeros((width + 1, width + 1), object)
    for (shift, row, column), total in _sum_symmetric_matrices(
        embeddings.select("embedding"), compute_digit_products, exactly=True
    ):
        gram[row, column] = gram[column, row] = gram[row, column] + (
            int(total) << shift
        )
    n, sums = gram[0, 0], gram[0, 1:]
    scatter = n * gram[1:, 1:] - np.outer(sums, sums)
    eigenvalues, axes = (
        _compute_top_eigenpairs(spark, scatter, n_components)
        if scatter.any()
        else ([], np.zeros((0, width)))
    )
    variances, explained = (
        [float(value / divisor) for value in eigenvalues]
        for divisor in (n * n, scatter.trace())
    )
    return Whitening(quantizer, n, sums.tolist(), axes, variances, explained)


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Add `whitened`, one value per component, and `deviation`, exactly n^2 times the squared distance from the mean.

    Keeps every row and needs no shuffle. Both columns are null for an embedding that is invalid for fitting or longer
    than the fitted width. `deviation` is also null if it overflows a long. Existing columns with these names are replaced.
    """
    n, width = max(model.n, 1), len(model.sums)
    floor_means, remainders = (
        np.array([divmod(total, n)[i] for total in model.sums], np.int64)
        for i in (0, 1)
    )
    projection = model.axes.T / np.sqrt(model.variances)

    @arrow_udf("whitened array<double>, deviation bigint")
    def whiten_batch(batch: pa.Array) -> pa.Array:
        x, is_valid = model.quantizer(batch, width)
        centred = x - floor_means - remainders / n
        overflows = np.square(centred * n).sum(axis=1) > 2**63 * (1 - 1e-12)
        deviation = pa.array(
            np.square(n * (x - floor_means) - remainders).sum(axis=1), mask=overflows
        )
        offsets = np.arange(len(x) + 1, dtype=np.int32) * len(model.axes)
        whitened = pa.ListArray.from_arrays(offsets, (centred @ projection).ravel())
        results = pa.StructArray.from_arrays(
            [whitened, deviation], ["whitened", "deviation"]
        )
        return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    ship_package(embeddings.sparkSession)
    passthrough_columns = columns_except(embeddings, ["whitened", "deviation"])
    return embeddings.select(
        *passthrough_columns, inline(array(whiten_batch("embedding")))
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity, or 0 if empty."""

    def compute_gram_matrix(batch: pa.ListArray) -> list[tuple[int, np.ndarray]]:
        values = _prepend_ones_column(
            batch.flatten().to_numpy().reshape(len(batch), -1)
        )
        return [(0, values.T @ values)]

    sums = {
        index[1:]: total
        for index, total in _sum_symmetric_matrices(
            whitened.select("whitened").dropna(), compute_gram_matrix
        )
    }
    means = {index: total / sums[0, 0] for index, total in sums.items()}
    return max(
        (
            abs(mean - means[0, i] * means[0, j] - (i == j))
            for (i, j), mean in means.items()
            if i
        ),
        default=0.0,
    )


def _prepend_ones_column(x: np.ndarray) -> np.ndarray:
    """Prepend a column of ones, so that the Gram matrix also holds the row count and the column sums."""
    return np.column_stack([np.ones(len(x), x.dtype), x])


def _sum_symmetric_matrices(
    df: DataFrame, matrix_fn: Callable, exactly: bool = False
) -> Iterator[tuple[tuple[int, ...], object]]:
    """Sum the (key, symmetric matrix) pairs from `matrix_fn` over batches of a column. Yields ((key, i, j), total)."""

    def emit_upper_triangles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                for key, matrix in matrix_fn(batch[0].slice(start, _ROW_BATCH_SIZE)):
                    i, j = np.triu_indices(len(matrix))
                    yield pa.record_batch(
                        {
                            "key": np.full(len(i), key),
                            "i": i,
                            "j": j,
                            "term": matrix[i, j],
                        }
                    )

    ship_package(df.sparkSession)
    terms = df.mapInArrow(
        emit_upper_triangles, "key bigint, i bigint, j bigint, term double"
    )
    total = F.sum(expr("CAST(bigint(term) AS decimal(38))" if exactly else "term"))
    *index_columns, totals = (
        terms.groupBy("key", "i", "j").agg(total).toArrow().to_pydict().values()
    )
    return zip(zip(*index_columns), totals)


def _compute_top_eigenpairs(
    spark: SparkSession, scatter: np.ndarray, n_components: int
) -> tuple[list[Fraction], np.ndarray]:
    """Compute the largest eigenvalues and their eigenvectors, in parallel over primes and then clusters of close roots."""

    def parallel_map(n_rows: int, step: Step, schema: str) -> list:
        row_ids = spark.range(
            n_rows, numPartitions=max(min(n_rows, task_count(spark)), 1)
        )
        return [
            result
            for _, result in sorted(
                apply_per_row(row_ids, ["id"], step, schema).collect()
            )
        ]

    primes = list(exact_spectrum.select_primes(scatter))
    residues = parallel_map(
        len(primes),
        lambda row: [
            {
                "residues": exact_spectrum.characteristic_polynomial_mod(
                    scatter, primes[row["id"]]
                )
            }
        ],
        "residues array<bigint>",
    )
    eigenvalues = exact_spectrum.largest_roots(
        exact_spectrum.chinese_remainder(zip(primes, residues)), n_components
    )
    clusters = exact_spectrum.cluster_roots(eigenvalues)
    eigenvectors = parallel_map(
        len(clusters),
        lambda row: [
            {
                "vectors": exact_spectrum.eigenvectors(
                    scatter, clusters[row["id"]]
                ).ravel()
            }
        ],
        "vectors array<double>",
    )
    return eigenvalues, np.concatenate([[], *eigenvectors]).reshape(
        len(eigenvalues), len(scatter)
    )
