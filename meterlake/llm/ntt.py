"""Exact pattern matching using squared differences and the number-theoretic transform (NTT).

A pattern p occurs at shift s of a window t if and only if the sum of (p[i] - t[s + i])^2 is zero
(Clifford and Clifford, 2007). The cross term is a convolution, computed here in integer arithmetic
modulo primes to avoid rounding errors. All arrays hold one sequence per column.
"""

import numpy as np

# Primes below 2^32 of the form k * 2^27 + 1, each paired with a primitive root.
_PRIME_FIELDS = ((3_221_225_473, 5), (3_489_660_929, 3), (3_892_314_113, 3))


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime`` using floor division, which NumPy vectorizes, unlike modulo."""
    return values - values // prime * prime


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones((1, 1), np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, _reduce_mod(powers * pow(base, len(powers), prime), prime)]
        )
    return powers


def _butterfly_halves(
    values: np.ndarray, half_size: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = values.reshape(-1, 2, half_size, values.shape[1])
    return pairs[:, 0], pairs[:, 1]


def convolve(
    left: np.ndarray, right: np.ndarray, size: int, prime: int, generator: int
) -> np.ndarray:
    """Compute column-wise cyclic convolutions modulo ``prime``. ``size`` must be a power of two."""
    root = pow(generator, (prime - 1) // size, prime)
    num_cols = left.shape[1]
    half_sizes = [1 << level for level in range(size.bit_length() - 1)]
    stacked = np.zeros((size, 2 * num_cols), np.uint64)
    stacked[: len(left), :num_cols], stacked[: len(right), num_cols:] = left, right

    # The forward transform outputs bit-reversed order, which the inverse transform takes as input.
    twiddles = _modular_powers(root, size // 2, prime)
    for half_size in reversed(half_sizes):
        low, high = _butterfly_halves(stacked, half_size)
        twiddled = (
            _reduce_mod(low + prime - high, prime)
            * twiddles[:: size // (2 * half_size)]
        )
        low[:], high[:] = _reduce_mod(low + high, prime), _reduce_mod(twiddled, prime)
    product = _reduce_mod(stacked[:, :num_cols] * stacked[:, num_cols:], prime)
    twiddles = _modular_powers(pow(root, -1, prime), size // 2, prime)
    for half_size in half_sizes:
        low, high = _butterfly_halves(product, half_size)
        twiddled = _reduce_mod(high * twiddles[:: size // (2 * half_size)], prime)
        low[:], high[:] = _reduce_mod(low + twiddled, prime), _reduce_mod(
            low + prime - twiddled, prime
        )
    return _reduce_mod(product * pow(size, -1, prime), prime)


def squared_differences(
    patterns: np.ndarray, windows: np.ndarray, prime: int, generator: int
) -> np.ndarray:
    """Return the sum of squared differences modulo ``prime`` for each shift of a pattern in its window."""
    pattern_len = len(patterns)
    window_len = len(windows)
    patterns, windows = (
        _reduce_mod(values.astype(np.uint64), prime) for values in (patterns, windows)
    )
    cross_terms = convolve(
        patterns[::-1], windows, 1 << (window_len - 1).bit_length(), prime, generator
    )
    prefix_sums = np.zeros((window_len + 1, windows.shape[1]), np.uint64)
    np.cumsum(_reduce_mod(windows * windows, prime), axis=0, out=prefix_sums[1:])
    squares = (
        prefix_sums[pattern_len:]
        - prefix_sums[:-pattern_len]
        + _reduce_mod(patterns * patterns, prime).sum(axis=0)
    )
    return _reduce_mod(
        squares + 2 * (prime - cross_terms[pattern_len - 1 : window_len]), prime
    )


def find_occurrences(patterns: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a (shift, column) mask of where each pattern of 31-bit symbols occurs in its window.

    A sum that is divisible by several primes and smaller than their product must be zero. A column
    is therefore checked against another prime only if its sums could reach the product so far.
    """
    value_range = np.ptp(np.concatenate([patterns, windows]), axis=0).astype(float)
    max_sums = len(patterns) * (value_range + 1) ** 2
    matches = np.ones((len(windows) - len(patterns) + 1, windows.shape[1]), bool)
    modulus = 1.0
    for prime, generator in _PRIME_FIELDS:
        needs_check = matches.any(axis=0) & (max_sums >= modulus)
        if needs_check.any():
            sums = squared_differences(
                patterns[:, needs_check], windows[:, needs_check], prime, generator
            )
            matches[:, needs_check] &= sums == 0
        modulus *= prime
    return matches
