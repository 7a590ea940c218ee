"""Vectorized exact arithmetic on arbitrary-precision numbers represented as 20-bit limbs.

A limb matrix has one column per number and one row per *bin*, ascending from a given lowest bin. A
limb in bin ``b`` has weight ``2 ** (20 * b)``. Limbs are stored as 64-bit integers, so they can be
added trillions of times before carries need to be propagated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BITS = 20
LOWEST_BIN = -54
# The 53-bit significand of a double spans at most this many bins.
BINS_PER_DOUBLE = 4

_MASK = (1 << BITS) - 1
_ROOM_FOR_CARRIES = 3
# Upper bound on the relative error from multiplying and dividing four estimates.
_ESTIMATE_ERROR = 12 * np.finfo(np.longdouble).eps


def split(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bins that each finite double spans, lowest first, and its signed limbs in those bins."""
    top_bin = (np.frexp(values)[1] - 1) // BITS
    bins = (
        np.maximum(top_bin - BINS_PER_DOUBLE + 1, LOWEST_BIN)
        + np.arange(BINS_PER_DOUBLE, dtype=top_bin.dtype)[:, None]
    )
    limbs = np.trunc(np.ldexp(values, -BITS * bins))
    limbs[:-1] -= limbs[1:] * (1 << BITS)
    return bins, limbs.astype(np.int64)


def total(values: np.ndarray) -> int:
    """Return the exact sum of finite doubles, in units of the lowest bin."""
    (bins, limbs), totals = split(values), np.zeros(1 - 2 * LOWEST_BIN, np.int64)
    np.add.at(totals, bins.ravel() - LOWEST_BIN, limbs.ravel())
    return sum(int(totals[i]) << (BITS * i) for i in np.flatnonzero(totals).tolist())


def running_totals(before: int, values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return exact cumulative sums, starting from the ``total`` in ``before``, as a limb matrix and its lowest bin."""
    bins, limbs = split(values)
    positions = (
        range(
            ((before & -before).bit_length() - 1) // BITS,
            before.bit_length() // BITS + 1,
        )
        if before
        else ()
    )
    initial_limbs = {
        i + LOWEST_BIN: abs(before) >> (BITS * i) & _MASK for i in positions
    }
    low = min([int(bins.min()), *initial_limbs])
    high = max([int(bins.max()), *initial_limbs])
    matrix = np.zeros((high - low + 1, len(values)), np.int64)
    matrix[bins - low, np.arange(len(values))] = limbs
    for bin_id, limb in initial_limbs.items():
        matrix[bin_id - low, 0] += limb if before > 0 else -limb
    return matrix.cumsum(axis=1), low


def _abs_and_sign(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the absolute values, with carries propagated so that every limb is a single digit, and the signs."""
    carry = 0
    for row in matrix:
        carry = (row + carry) >> BITS
    signs = np.where(carry < 0, -1, 1)
    digits = np.concatenate(
        [matrix * signs, np.zeros((_ROOM_FOR_CARRIES, matrix.shape[1]), np.int64)]
    )
    for i in range(len(digits) - 1):
        digits[i + 1] += digits[i] >> BITS
    return digits & _MASK, signs


def _leading_digits(
    digits: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each number's top ``count`` digits, the row of the lowest one, and whether any lower digit is nonzero."""
    is_nonzero = digits != 0
    rows = (
        len(digits)
        - count
        - is_nonzero[::-1].argmax(axis=0)
        + np.arange(count)[:, None]
    )
    leading = np.take_along_axis(digits, np.maximum(rows, 0), axis=0) * (rows >= 0)
    return (
        leading,
        rows[0],
        is_nonzero.any(axis=0) & (is_nonzero.argmax(axis=0) < rows[0]),
    )


def _long_divide(
    digits: np.ndarray, divisors: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Divide by divisors below 2 ** 43. Return the quotients rounded to 53 bits and the row of each units digit."""
    digits, row, is_inexact = _leading_digits(
        digits, BINS_PER_DOUBLE + 1 + 2 * len(divisors)
    )
    for divisor in divisors:
        remainder = 0
        for i in reversed(range(len(digits))):
            digits[i], remainder = np.divmod((remainder << BITS) + digits[i], divisor)
        is_inexact |= remainder != 0
    (lowest, low, high, highest), shift, is_truncated = _leading_digits(
        digits, BINS_PER_DOUBLE
    )
    # Both halves are exact doubles and the last bit is a sticky bit for the discarded digits, so the sum rounds correctly.
    upper = highest << BITS | high
    lower = low << BITS | lowest | (is_inexact | is_truncated)
    return upper * float(1 << 2 * BITS) + lower, row + shift


def quotients(matrix: np.ndarray, low: int, *divisors: np.ndarray) -> np.ndarray:
    """Divide each number by its divisors and round to the nearest double."""
    digits, signs = _abs_and_sign(matrix)
    rounded, row = _long_divide(digits, divisors)
    with np.errstate(over="ignore"):
        return np.ldexp(signs * rounded, BITS * (low + row))


def spreads(
    sums: np.ndarray,
    squares: np.ndarray,
    low: int,
    counts: np.ndarray,
    ddof: int,
    take_sqrt: bool,
) -> np.ndarray:
    """Return variances with divisor ``counts - ddof``, or standard deviations. ``squares`` starts at bin ``2 * low``.

    The numerator ``counts * squares - sums ** 2`` is computed exactly, which avoids catastrophic cancellation.
    """
    sums = _abs_and_sign(sums)[0]
    squares = _abs_and_sign(squares)[0]
    numerators = np.zeros((max(2 * len(sums), len(squares)), len(counts)), np.int64)
    numerators[: len(squares)] = squares * counts
    for i in np.flatnonzero(sums.any(axis=1)):
        numerators[i : i + len(sums)] -= sums[i] * sums
    rounded, row = _long_divide(
        _abs_and_sign(numerators)[0],
        (np.maximum(counts, 1), np.maximum(counts - ddof, 1)),
    )
    exponent = BITS * (2 * low + row)
    with np.errstate(over="ignore"):
        return (
            np.ldexp(np.sqrt(rounded), exponent // 2)
            if take_sqrt
            else np.ldexp(rounded, exponent)
        )


def _products(matrix: np.ndarray, other: np.ndarray) -> np.ndarray:
    (matrix, signs), (other, other_signs) = _abs_and_sign(matrix), _abs_and_sign(other)
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    other = other[: np.flatnonzero(other.any(axis=1)).max(initial=0) + 1]
    products = np.zeros(
        (nonzero_rows.max(initial=0) + len(other), len(signs)), np.int64
    )
    for i in nonzero_rows:
        products[i : i + len(other)] += matrix[i] * other
    return products * (signs * other_signs)


def determinants(
    a: np.ndarray, d: np.ndarray, b: np.ndarray, c: np.ndarray
) -> np.ndarray:
    """Compute ``a * d - b * c`` exactly. Both products must start at the same bin."""
    ad, bc = _products(a, d), _products(b, c)
    differences = np.zeros((max(len(ad), len(bc)), ad.shape[1]), np.int64)
    differences[: len(ad)] = ad
    differences[: len(bc)] -= bc
    return differences


def _to_longdouble(matrix: np.ndarray, low: int = 0) -> np.ndarray:
    """Convert the numbers to the platform's widest floating-point type, accurate to about 1 ULP."""
    (digits, signs), result = _abs_and_sign(matrix), np.zeros(
        matrix.shape[1], np.longdouble
    )
    for i in np.flatnonzero(digits.any(axis=1)).tolist():
        result += digits[i] * np.ldexp(np.longdouble(1), BITS * (low + i))
    return result * signs


def _rounded(
    estimates: np.ndarray, compute_exact: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Round to the nearest doubles, using ``compute_exact`` where the estimation error makes that ambiguous (about 2%)."""
    result, upper_bound = (
        (estimates * (1 + sign * _ESTIMATE_ERROR)).astype(np.float64)
        for sign in (-1, 1)
    )
    ambiguous = np.flatnonzero(
        (result != upper_bound)
        | ~np.isfinite(result)
        | (np.abs(result) < np.finfo(np.float64).tiny)
    )
    if len(ambiguous):
        result[ambiguous] = compute_exact(ambiguous)
    return result


def divide_limbs(
    numerators: np.ndarray, denominators: np.ndarray, low: int
) -> np.ndarray:
    """Divide by positive multi-limb numbers, as if computed to 90 bits and then rounded. A zero divisor gives NaN.

    ``low`` is the lowest bin of the numerators minus the lowest bin of the denominators.
    """
    with np.errstate(all="ignore"):
        estimates = _to_longdouble(numerators, low) / _to_longdouble(denominators)
        return _rounded(
            estimates,
            lambda indices: _long_ratios(
                numerators[:, indices], denominators[:, indices], low
            ),
        )


def _long_ratios(
    numerators: np.ndarray, denominators: np.ndarray, low: int
) -> np.ndarray:
    (numer_digits, signs), (denom_digits, _) = _abs_and_sign(numerators), _abs_and_sign(
        denominators
    )
    (numer_digits, numer_row, _), (denom_digits, denom_row, _) = _leading_digits(
        numer_digits, 7
    ), _leading_digits(denom_digits, 7)
    divisors = quotients(denom_digits, 0)
    # Estimate the quotient with three fractional limbs, then correct it using the exact remainder.
    estimates = np.floor(
        quotients(numer_digits, 3) / np.where(divisors > 0, divisors, np.inf)
    )
    estimate_digits = (
        np.floor(np.ldexp(estimates, -BITS * np.arange(5)[:, None])) % (1 << BITS)
    ).astype(np.int64)
    remainders = determinants(
        numer_digits,
        np.full((1, len(estimates)), 1 << 3 * BITS),
        estimate_digits,
        denom_digits,
    )
    corrected = estimates + quotients(remainders, 0) / np.where(
        divisors > 0, divisors, np.nan
    )
    with np.errstate(over="ignore"):
        return np.ldexp(signs * corrected, BITS * (low + numer_row - denom_row - 3))


def cosine_similarities(
    dot: np.ndarray, norm_sq: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return ``dot / sqrt(norm_sq * other)``, or NaN if either squared norm is zero. The bin offsets must cancel."""

    def compute_exact_squares(indices: np.ndarray) -> np.ndarray:
        return _long_ratios(
            _products(dot[:, indices], dot[:, indices]),
            _products(norm_sq[:, indices], other[:, indices]),
            0,
        )

    with np.errstate(all="ignore"):
        numerators = _to_longdouble(dot)
        squares = _rounded(
            numerators / _to_longdouble(norm_sq) * (numerators / _to_longdouble(other)),
            compute_exact_squares,
        )
        return np.where(numerators < 0, -1, 1) * np.sqrt(squares)
