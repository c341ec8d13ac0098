import tracemalloc

import numpy as np
import pytest

from gaugeloom.estimators.neighbors import DISTANCE_DECIMALS, nearest


@pytest.mark.parametrize(("decimals", "outlier"), [(0, 1), (9, 1), (2, 1e6)])
def test_high_dimensional_search_is_exact_with_bounded_memory(decimals, outlier):
    x = np.random.default_rng(2).normal(size=(300, 1001)).round(decimals)
    x[150:200], x[7, 3] = x[:50], outlier
    tracemalloc.start()
    try:
        indices, distances = nearest(x[:100], x[40:], 60, "manhattan")
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    exact_distances = np.array(
        [np.abs(query - x[40:]).sum(axis=1) for query in x[:100]]
    )
    np.testing.assert_equal(
        indices,
        exact_distances.round(DISTANCE_DECIMALS).argsort(axis=1, kind="stable")[:, :60],
    )
    np.testing.assert_equal(
        distances, np.take_along_axis(exact_distances, indices, axis=1)
    )
    assert peak_bytes < 5 * x.nbytes


def test_high_dimensional_search_breaks_ties_by_lowest_index():
    assert nearest(np.ones((1, 600)), np.ones((5, 600)), 2, "manhattan")[
        0
    ].tolist() == [[0, 1]]
