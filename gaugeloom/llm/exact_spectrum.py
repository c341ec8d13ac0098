"""Eigenvalues and eigenvectors of a positive semidefinite integer matrix, from its exact characteristic polynomial.

Matrices are arrays of Python integers, and polynomial coefficients are in ascending order of degree. Each prime and
each root cluster can be processed independently, so `whitening` runs them as separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np

# Root precision in bits. Roots that agree in the first _GROUP_BITS bits have their eigenvectors orthogonalized.
_ROOT_BITS = 100
_GROUP_BITS = 40
# Extra digits of precision for inverse iteration, beyond those required by the magnitude of the matrix entries.
_GUARD_DIGITS = 60


def select_primes(matrix: np.ndarray) -> Iterator[int]:
    """Yield enough primes below 2^31 to reconstruct every coefficient of the characteristic polynomial.

    By Hadamard's inequality, no coefficient exceeds the product of 1 + diagonal.
    """
    remaining_bound = 2 * math.prod(1 + matrix.diagonal())
    divisors = np.arange(3, math.isqrt(2**31) + 1, 2)
    for candidate in range(2**31 - 1, 2**30, -2):
        if not remaining_bound:
            return
        if (candidate % divisors).all():
            remaining_bound //= candidate
            yield candidate


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo `prime` by recurrence over the Hessenberg form's leading blocks."""
    hessenberg = _hessenberg((matrix % prime).astype(np.int64), prime)
    block_polynomials = np.eye(len(matrix) + 1, dtype=np.int64)
    subdiagonal_products = np.ones(0, np.int64)
    for size in range(len(matrix)):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[size, size - 1] % prime, 1
        )
        factors = subdiagonal_products * hessenberg[: size + 1, size] % prime
        weighted_sum = (factors[:, None] * block_polynomials[: size + 1] % prime).sum(
            axis=0
        )
        block_polynomials[size + 1] = (
            np.roll(block_polynomials[size], 1) - weighted_sum
        ) % prime
    return block_polynomials[-1]


def chinese_remainder(residues: Iterable[tuple[int, Sequence[int]]]) -> list[int]:
    """Reconstruct the integers of smallest absolute value from (prime, remainders) pairs."""
    values, modulus = 0, 1
    for prime, remainders in residues:
        values = values + modulus * (
            (np.array(remainders, object) - values) * pow(modulus, -1, prime) % prime
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in values]


def largest_roots(polynomial: Sequence[int], max_roots: int) -> list[Fraction]:
    """Return tight lower bounds for up to `max_roots` positive roots, largest first and with multiplicity.

    Uses bisection. All roots are real, so Descartes' rule of signs gives the exact number above any point. Once a root
    is isolated in an interval, checking the polynomial's sign is enough.
    """
    polynomial = list(polynomial)[
        next(power for power, coeff in enumerate(polynomial) if coeff) :
    ]
    trace = -polynomial[-2] if len(polynomial) > 1 else 0
    roots = []
    intervals = [(Fraction(0), Fraction(2 ** trace.bit_length()), len(polynomial) - 1)]
    while intervals and len(roots) < max_roots:
        low, high, n_inside = intervals.pop()
        if not n_inside or (high - low) * 2**_ROOT_BITS <= low:
            roots += [low] * n_inside
            continue
        midpoint = (low + high) / 2
        if n_inside == 1:
            value = reduce(
                lambda acc, coeff: acc * midpoint.numerator + coeff,
                _scale_roots(polynomial, midpoint),
            )
            n_above = int(value * (-1) ** len(roots) < 0)
        else:
            n_above = _count_roots_above(polynomial, midpoint) - len(roots)
        intervals += [(low, midpoint, n_inside - n_above), (midpoint, high, n_above)]
    return roots[:max_roots]


def cluster_roots(roots: Sequence[Fraction]) -> list[Sequence[Fraction]]:
    """Split roots, sorted in descending order, into clusters of nearly equal values."""
    splits = [
        i
        for i, (high, low) in enumerate(pairwise(roots), 1)
        if (high - low) * 2**_GROUP_BITS > high
    ]
    return [
        roots[start:end] for start, end in pairwise([0, *splits, len(roots)]) if end
    ]


def eigenvectors(matrix: np.ndarray, roots: Sequence[Fraction]) -> np.ndarray:
    """Compute orthonormal eigenvectors for a root cluster, each with its largest-magnitude entry positive.

    Uses inverse iteration: the matrix shifted by a root is nearly singular, so repeated solves converge to that root's
    eigenspace.
    """
    rng, basis = np.random.default_rng(0), []
    with localcontext(prec=_GUARD_DIGITS + len(str(int(matrix.trace() / roots[-1])))):
        for root in roots:
            shift = Decimal(root.numerator) / root.denominator
            lu, permutation = _lu_factor(
                matrix - np.eye(len(matrix), dtype=object) * shift
            )
            vector = np.array(list(map(Decimal, rng.normal(size=len(matrix)))))
            for _ in range(2):
                vector = _lu_solve(lu, vector[permutation])
                vector = vector - sum(
                    basis_vector * (basis_vector @ vector) for basis_vector in basis
                )
                vector = vector / (vector @ vector).sqrt().copy_sign(
                    max(vector, key=abs)
                )
            basis.append(vector)
    return np.array(basis, float)


def _hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce the matrix in place to upper Hessenberg form modulo `prime`.

    Each row operation is paired with the inverse column operation to preserve similarity.
    """
    for pivot in range(1, len(matrix) - 1):
        if not len(nonzero_rows := pivot + np.flatnonzero(matrix[pivot:, pivot - 1])):
            continue
        swap = [pivot, nonzero_rows[0]]
        trailing = slice(pivot + 1, None)
        matrix[swap] = matrix[swap[::-1]]
        matrix[:, swap] = matrix[:, swap[::-1]]
        factors = (
            matrix[trailing, pivot - 1]
            * pow(int(matrix[pivot, pivot - 1]), -1, prime)
            % prime
        )
        matrix[trailing] = (matrix[trailing] - np.outer(factors, matrix[pivot])) % prime
        matrix[:, pivot] = (
            matrix[:, pivot] + (matrix[:, trailing] * factors % prime).sum(axis=1)
        ) % prime
    return matrix


def _scale_roots(polynomial: Sequence[int], point: Fraction) -> list[int]:
    """Scale the roots by the power-of-two denominator of `point` and return the coefficients, highest degree first."""
    n_bits = point.denominator.bit_length() - 1
    return [coeff << i * n_bits for i, coeff in enumerate(reversed(polynomial))]


def _count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count roots above `point` as sign changes in the Taylor coefficients, found by repeated synthetic division."""
    quotient = _scale_roots(polynomial, point)
    signs = []
    while quotient:
        *quotient, remainder = accumulate(
            quotient, lambda acc, coeff: acc * point.numerator + coeff
        )
        if remainder:
            signs.append(remainder > 0)
    return sum(previous != current for previous, current in pairwise(signs))


def _lu_factor(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factor the matrix in place with partial pivoting and return the packed LU factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for pivot in range(len(matrix) - 1):
        swap = [pivot, pivot + np.abs(matrix[pivot:, pivot]).argmax()]
        trailing = slice(pivot + 1, None)
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[trailing, pivot] /= matrix[pivot, pivot]
        matrix[trailing, trailing] -= np.outer(
            matrix[trailing, pivot], matrix[pivot, trailing]
        )
    return matrix, permutation


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for i in range(len(vector)):
        vector[i + 1 :] -= lu[i + 1 :, i] * vector[i]
    for i in reversed(range(len(vector))):
        vector[i] /= lu[i, i]
        vector[:i] -= lu[:i, i] * vector[i]
    return vector
