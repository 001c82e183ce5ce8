"""Shifted Hilbert curves over random projections of a vector space (Liao, Lopez and Leutenegger, 2001)."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 63
_QUANTILES = np.linspace(0, 1, 65)


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # The interleaved bits are the Gray code of the Hilbert index; convert them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


@dataclass(frozen=True)
class Curve:
    """A shifted Hilbert curve defined by orthonormal directions, each with data quantiles and a grid shift."""

    directions: np.ndarray
    quantiles: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_axes: int, rng: np.random.Generator
    ) -> "Curve":
        """Fit a curve with up to ``max_axes`` axes, drawn from the centred sample to avoid zero-variance directions."""
        centred = sample - sample.mean(axis=0)
        directions = np.linalg.qr(
            centred.T @ rng.standard_normal((len(sample), max_axes))
        )[0]
        quantiles = np.quantile(sample @ directions, _QUANTILES, axis=0).T
        return cls(directions, quantiles, rng.random(directions.shape[1]))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector."""
        # Unlike matmul, einsum sums in the same order regardless of the other rows in the batch.
        projected = np.einsum("vd,da->av", vectors, self.directions)
        quantile_ranks = np.array(
            [
                np.interp(*axis, _QUANTILES)
                for axis in zip(projected, self.quantiles, strict=True)
            ]
        )
        bits = min(_KEY_BITS // len(quantile_ranks), 31)
        return hilbert_keys((quantile_ranks.T + self.shifts) * 2 ** (bits - 1), bits)
