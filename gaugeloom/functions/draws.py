"""Random draws made from hashes, so that they do not depend on partitioning, batching or retries."""

import math
from itertools import accumulate

import numpy as np

from gaugeloom.functions.arrays import let

# A uniform draw has this many bits, so the Poisson distribution function reaches 1 within the listed counts.
_DRAW_BITS = 32
_POISSON_CDF_THRESHOLDS = [
    round(2**_DRAW_BITS * p)
    for p in accumulate(1 / math.e / math.factorial(n) for n in range(13))
]
_XXHASH_PRIMES = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5],
    np.uint64,
)


def poisson(hashed: str) -> str:
    """A Poisson draw with mean 1 from a 64-bit hash: how often a resample takes a row."""
    cases = " ".join(
        f"WHEN uniform < {step} THEN {count}"
        for count, step in enumerate(_POISSON_CDF_THRESHOLDS)
    )
    return let(
        "uniform",
        f"shiftrightunsigned({hashed}, {64 - _DRAW_BITS})",
        f"CASE {cases} END",
    )


def poisson_counts(hashes: np.ndarray) -> np.ndarray:
    """The same draws for an array of hashes."""
    uniform = hashes >> (64 - _DRAW_BITS) & (2**_DRAW_BITS - 1)
    return np.searchsorted(_POISSON_CDF_THRESHOLDS, uniform, side="right")


def xxhash64_range(starts: np.ndarray, n_numbers: int) -> np.ndarray:
    """SQL's xxhash64(key, number) for the int numbers from 0, with a line for each of the `starts`, xxhash64(key)."""
    first, second, third, offset = _XXHASH_PRIMES
    hashes = (starts.view(np.uint64)[:, None] + offset + 4) ^ (
        np.arange(n_numbers, dtype=np.uint64) * first
    )
    hashes = (hashes << 23 | hashes >> 41) * second + third
    hashes = (hashes ^ hashes >> 33) * second
    hashes = (hashes ^ hashes >> 29) * third
    return (hashes ^ hashes >> 32).view(np.int64)
