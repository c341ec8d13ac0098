from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from gaugeloom.llm import exact_spectrum, queries
from gaugeloom.llm.whitening import Quantizer, fit_whitening, identity_error, whiten
from tests.llm.support import collect_by_key
from tests.support import rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_charpoly_crt(matrix):
    primes = exact_spectrum.select_primes(matrix)
    return exact_spectrum.chinese_remainder(
        (p, exact_spectrum.characteristic_polynomial_mod(matrix, p).tolist())
        for p in primes
    )


def compute_charpoly_faddeev_leverrier(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier recurrence, using integer arithmetic."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // step)
    return coefficients[::-1]


@settings(database=None, deadline=None, max_examples=150)
@given(
    x=arrays(
        np.int64,
        st.tuples(st.integers(1, 7), st.integers(1, 6)),
        elements=st.sampled_from([0, 1, -2, 10**9]),
    )
)
def test_charpoly_rank_and_eigenvectors_are_correct_for_sparse_and_badly_scaled_matrices(
    x,
):
    matrix = x.astype(object).T @ x.astype(object)
    polynomial = compute_charpoly_crt(matrix)
    assert polynomial == compute_charpoly_faddeev_leverrier(matrix)
    roots = exact_spectrum.largest_roots(polynomial, len(matrix))
    assert roots == sorted(roots, reverse=True)
    assert float(np.prod(roots)) == pytest.approx(
        abs(next(value for value in polynomial if value)), rel=1e-15
    )
    clusters = exact_spectrum.cluster_roots(roots)
    eigenvectors = np.vstack(
        [
            np.zeros((0, len(matrix))),
            *(exact_spectrum.eigenvectors(matrix, cluster) for cluster in clusters),
        ]
    )
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(roots)), atol=1e-15
    )
    reconstructed = eigenvectors.T * np.array(roots, float) @ eigenvectors
    np.testing.assert_allclose(
        reconstructed, matrix.astype(float), atol=1e-15 * matrix.trace()
    )


def test_eigenvalues_equal_in_double_precision_have_distinct_eigenvectors():
    matrix = np.array([[10**20, 1], [1, 10**20]], object)
    roots = exact_spectrum.largest_roots(compute_charpoly_crt(matrix), 2)
    assert [round(root) for root in roots] == [10**20 + 1, 10**20 - 1]
    np.testing.assert_allclose(
        np.abs(exact_spectrum.eigenvectors(matrix, roots) @ [1, 1]),
        [2**0.5, 0],
        atol=1e-15,
    )


def test_whitening_report_matches_dense_eigendecomposition(spark, small_dir):
    embeddings = pd.read_parquet(f"{small_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    x = (
        np.floor(64 * np.stack(embeddings["embedding"]).astype(float)).astype(np.int64)
        + 1_000_000
    )
    variances, axes = (
        part[..., :-33:-1] for part in np.linalg.eigh(np.cov(x.T, bias=True))
    )
    expected = (x - x.mean(axis=0)) @ axes / np.sqrt(variances)

    actual = (
        queries.whitened_embeddings(spark, small_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    whitened = actual["whitened"].to_numpy().reshape(len(x), 32)
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-8
    )
    np.testing.assert_allclose(
        actual["explained"], np.tile(variances / x.var(axis=0).sum(), len(x))
    )
    assert list(actual["deviation"]) == list(
        ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).repeat(32)
    )
    assert list(actual["component"][:32]) == list(range(1, 33)) and set(
        actual["n"]
    ) == {len(x)}
    assert (
        actual["identity_error"].nunique() == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_whitening_ill_conditioned_data_is_accurate_and_independent_of_partitioning(
    spark,
):
    dominant, perturbation = (
        np.random.default_rng(0).integers([-(10**10), -2], [10**10, 3], (5000, 2)).T
    )
    x = np.column_stack([dominant, dominant + perturbation, np.full(5000, 10**15)])
    df = spark.createDataFrame(
        list(enumerate(x.astype(float).tolist())), EMBEDDING_SCHEMA
    )
    model, multi_partition_model = (
        fit_whitening(df.repartition(n), quantizer=Quantizer(scale=1)) for n in (1, 5)
    )
    assert (model.axes == multi_partition_model.axes).all() and model.sums == x.astype(
        object
    ).sum(axis=0).tolist()
    residual_variance = perturbation.var() * (
        1 - np.corrcoef(dominant, perturbation)[0, 1] ** 2
    )
    assert len(model.variances) == 2 and model.variances[1] == pytest.approx(
        residual_variance / 2, rel=1e-9
    )
    whitened = whiten(df, model)
    assert identity_error(whitened) < 1e-5 and rows(
        whitened.select("deviation").distinct()
    ) == [(None,)]


def test_whitening_handles_edge_case_embeddings_tied_variances_and_column_name_collisions(
    spark,
):
    valid_records = [
        (1, [1.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 1.0]),
        (4, [0.0, -1.0, 0.0]),
        (None, []),
        (None, []),
    ]
    invalid_records = [
        (5, None),
        (6, [None, 1.0]),
        (7, [float("nan")]),
        (8, [0.0, float("-inf")]),
        (9, [1e300]),
    ]
    df = spark.createDataFrame(
        valid_records + invalid_records, EMBEDDING_SCHEMA
    ).withColumns({"whitened": lit(1), "key": lit(2)})
    model = fit_whitening(df, quantizer=Quantizer(64, 1_000_000))
    assert (model.n, model.explained, model.variances) == (
        6,
        [0.5, 0.5],
        [float(Fraction(64 * 64, 3))] * 2,
    )
    actual = collect_by_key(whiten(df, model), "vec_id")
    assert [tuple(actual[n])[2:] for n in range(5, 10)] == [(2, None, None)] * 5
    assert (actual[1].deviation, actual[None].whitened) == ((6 * 64) ** 2, [0, 0])
    assert identity_error(whiten(df, model)) < 1e-15
    assert identity_error(
        whiten(df.where("vec_id IN (1, 2, 3, 4)"), model)
    ) == pytest.approx(0.5)


def test_identical_embeddings_have_no_principal_components(spark):
    df = spark.createDataFrame([(1, [0.5, 2.0])] * 3, EMBEDDING_SCHEMA)
    assert rows(whiten(df, fit_whitening(df)), "whitened", "deviation") == [([], 0)] * 3
