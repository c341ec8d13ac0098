from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeloom.llm.ragged import offsets_from_sizes, segment_sum
from gaugeloom.llm.set_differences import (
    DifferenceGroup,
    symmetric_differences,
    compute_excess,
    majority_template,
)

SHINGLES = st.integers(0, 11)


def flatten_sets(sets):
    return np.array(
        [value for shingles in sets for value in sorted(shingles)], np.uint64
    ), offsets_from_sizes([len(shingles) for shingles in sets])


def brute_force_components(sets, percent):
    components = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if 100 * len(left & right) >= percent * len(left | right):
                low, high = sorted((components[i], components[j]))
                components = [low if label == high else label for label in components]
    return components


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(st.sets(SHINGLES, min_size=1), max_size=12),
    st.sets(SHINGLES),
    st.sampled_from([50, 60, 75, 80, 100]),
)
def test_components_from_shared_differences_match_brute_force_for_any_template(
    sets, template, percent
):
    values, offsets = flatten_sets(sets)
    differences, difference_offsets = symmetric_differences(
        np.array(sorted(template), np.uint64), values, offsets
    )
    excesses = compute_excess(np.diff(offsets), np.diff(difference_offsets), percent)
    frequencies = Counter(differences.tolist())
    is_shared = np.array(
        [frequencies[value] > 1 for value in differences.tolist()], bool
    )
    group = DifferenceGroup(
        differences[is_shared],
        offsets_from_sizes(segment_sum(is_shared, difference_offsets)),
        excesses,
        percent,
    )
    assert group.components(np.arange(len(sets))).tolist() == brute_force_components(
        sets, percent
    )


def test_majority_template_is_not_skewed_by_one_large_set():
    sets = [{1, 2, 3}, {1, 2, 4}, {1, 3, 5}, set(range(1, 1000))]
    assert majority_template(*flatten_sets(sets)).tolist() == [1, 2, 3]
