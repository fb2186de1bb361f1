"""Sums of squared differences between integer blocks and sliding windows, using a number-theoretic transform (NTT).

All arithmetic is exact integer arithmetic modulo a prime, so a zero sum is never missed due to rounding.
"""

import numpy as np

# 7 * 2**26 + 1. Supports transform sizes up to 2**26, and 27 times its square still fits in 63 bits.
PRIME = 469_762_049
_GENERATOR = 3


def _reduce_mod_prime(values: np.ndarray) -> np.ndarray:
    """Reduce the values modulo ``PRIME``. In NumPy, floor division by a constant is much faster than ``%``."""
    multiples = values // PRIME
    multiples *= PRIME
    return np.subtract(values, multiples, out=multiples)


def _roots_of_unity(size: int) -> np.ndarray:
    """Return the first half of the powers of a primitive root of unity of order ``size``."""
    root = pow(_GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.ones(1, np.int64)
    while 2 * len(powers) < size:
        powers = np.concatenate(
            [powers, _reduce_mod_prime(powers * pow(root, len(powers), PRIME))]
        )
    return powers


def transform(columns: np.ndarray, size: int) -> np.ndarray:
    """Compute the NTT of each column of residues, zero-padded to ``size``. Both lengths must be powers of two.

    Intermediate stages reduce only the products, since a sum grows by less than the prime per stage.
    """
    twiddles = _roots_of_unity(size)[:, None, None]
    result = np.broadcast_to(columns, (size // len(columns), *columns.shape))
    while len(result) < size:
        even, odd = np.split(result, 2, axis=1)
        twiddled_odd = _reduce_mod_prime(odd * twiddles[:: size // (2 * len(result))])
        result = np.empty((2 * len(even), *even.shape[1:]), np.int64)
        np.add(even, twiddled_odd, out=result[: len(even)])
        np.subtract(even, twiddled_odd, out=result[len(even) :])
    return _reduce_mod_prime(result[:, 0])


def squared_differences(windows: np.ndarray, block: int) -> np.ndarray:
    """Compute the sum of squared differences between each column's first ``block`` values and those at each lag.

    The result has one row per lag from 0 to ``len(windows) - block``, with values modulo the prime.
    Each value is computed as two sums of squares minus twice the cross-correlation.
    """
    size = len(windows)
    spectrum = _reduce_mod_prime(
        transform(windows[block - 1 :: -1], size) * transform(windows, size)
    )
    # Applying the forward transform twice returns the sequence reversed and scaled by its length.
    correlations = transform(spectrum, size)[-np.arange(block - 1, size)]
    prefix_sums = np.zeros((size + 1, windows.shape[1]), np.int64)
    np.cumsum(_reduce_mod_prime(windows * windows), axis=0, out=prefix_sums[1:])
    return _reduce_mod_prime(
        prefix_sums[block]
        + prefix_sums[block:]
        - prefix_sums[:-block]
        - correlations * (2 * pow(size, -1, PRIME))
    )
