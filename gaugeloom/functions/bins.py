"""Functions for binning numbers into ordinal classes and mapping classes back to numbers."""

import numpy as np

N_CLASSES = 8
# Changes are rounded to this precision before binning, so that 0.1 + 0.2 and 0.3 get the same class.
CHANGE_DECIMALS = 6
EDGE_DECIMALS = 9
# Assigns a value to the upper bin if it is below an edge only because of floating-point error.
EDGE_TOLERANCE = 1e-9


def round_double(value: str, decimals: int = CHANGE_DECIMALS) -> str:
    """Round a double without using decimal arithmetic. Never returns negative zero."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals} + 0D)"


def round_to_multiple(value: str, step: int) -> str:
    """Round to the nearest multiple of `step`, with ties going to the even quotient."""
    return f"(CAST(rint(({value}) / {step}) AS bigint) * {step})"


def equal_width_bin(value: str, low: str, high: str, n_bins: int) -> str:
    """Return the zero-based bin of a value in [low, high]. The last bin is closed; a zero-width range gives bin 0."""
    bin_index = (
        f"floor({n_bins} * ({value} - {low}) / ({high} - {low}) + {EDGE_TOLERANCE})"
    )
    return f"CAST(if({high} = {low}, 0, least({bin_index}, {n_bins - 1})) AS int)"


def _edges(edge_expr: str, n_bins: str) -> str:
    return f"array_distinct(transform(sequence(0, {n_bins}), step -> {round_double(edge_expr, EDGE_DECIMALS)}))"


def quantile_edges(sorted_values: str, n_bins: str) -> str:
    """Return distinct equal-frequency bin edges, using linearly interpolated quantiles of a sorted array."""
    position = f"(step * (size({sorted_values}) - 1) / {n_bins})"
    lower = f"get({sorted_values}, int(floor({position})))"
    upper = f"get({sorted_values}, int(ceil({position})))"
    return _edges(
        f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))", n_bins
    )


def uniform_edges(sorted_values: str, n_bins: str) -> str:
    """Return distinct equal-width bin edges for a sorted array."""
    low = f"get({sorted_values}, 0)"
    high = f"try_element_at({sorted_values}, -1)"
    return _edges(f"({low} + step * ({high} - {low}) / {n_bins})", n_bins)


def class_label(change: str, edges: str, max_bins: int = N_CLASSES) -> str:
    """Return the class label of a change: the number of interior edges at or below it. Nulls are preserved."""
    indicators = (
        f"if(get({edges}, {i}) <= {round_double(change)}, 1, 0)"
        for i in range(1, max_bins)
    )
    return f"if({change} IS NULL, NULL, least({' + '.join(indicators) or 0}, greatest(size({edges}) - 2, 0)))"


def class_labels(changes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the class labels of an array of changes. NumPy equivalent of `class_label`."""
    return (edges[1:-1, None] <= changes.round(CHANGE_DECIMALS)).sum(
        axis=0, dtype=np.int32
    )


def lower_edge(label: str, edges: str) -> str:
    return f"{edges}[int({label})]"


def upper_edge(label: str, edges: str) -> str:
    return f"{edges}[least(int({label}) + 1, size({edges}) - 1)]"


def midpoint(label: str, edges: str) -> str:
    """Return the bin midpoint, which is the change that a class represents."""
    return f"(({lower_edge(label, edges)} + {upper_edge(label, edges)}) / 2)"
