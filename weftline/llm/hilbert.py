"""Map documents to Hilbert curve keys, so that nearby keys tend to have similar content."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from weftline.llm.arrays import find_runs, mix64

# Keys are non-negative signed 64-bit integers.
KEY_BITS = 63

# With this slope, the logistic function approximates the standard normal CDF.
_NORMAL_SLOPE = 1.702


def hilbert_keys(coordinates: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``n_bits``-bit coordinates (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    bit_masks = [1 << level for level in range(n_bits - 1, 0, -1)]
    for bit in bit_masks:
        for axis in axes:
            in_upper_half = axis & bit != 0
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(in_upper_half, bit - 1, swap_mask)
            axis ^= swap_mask

    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for bit in bit_masks:
        axes ^= np.where(last_axis & bit, bit - 1, 0)

    keys = np.zeros(len(coordinates), dtype=np.int64)
    for level in reversed(range(n_bits)):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over a random projection of hashed token counts.

    Tokens are hashed into ``n_features`` buckets, and a document's vector is the square root of its
    bucket counts, normalized to unit length. Each of its ``n_dimensions`` projections is therefore
    standard normal, and is quantized into bins of roughly equal probability. A document without
    tokens maps to the center of the space.
    """

    n_dimensions: int = 5
    n_features: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.n_dimensions <= KEY_BITS or self.n_features < 1:
            raise ValueError(
                f"a curve needs 2 to {KEY_BITS} dimensions, and some features"
            )

    @cached_property
    def _directions(self) -> np.ndarray:
        shape = self.n_dimensions, self.n_features
        return np.random.RandomState(self.seed).standard_normal(shape)

    def keys(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each document's key, given the concatenated ``tokens`` and per-document ``sizes``."""
        token_to_feature = mix64(np.arange(tokens.max(initial=0) + 1)) % self.n_features
        flat_indices = np.repeat(np.arange(len(sizes)) * self.n_features, sizes)
        flat_indices += token_to_feature.astype(np.int64)[tokens]
        flat_indices.sort()
        starts, counts = find_runs(flat_indices)
        doc_indices, features = np.divmod(flat_indices[starts], self.n_features)
        weights = np.sqrt(counts / sizes[doc_indices])
        projections = np.column_stack(
            [
                np.bincount(doc_indices, weights * direction[features], len(sizes))
                for direction in self._directions
            ]
        )
        n_bits = KEY_BITS // self.n_dimensions
        cdf_values = (1 + np.tanh(_NORMAL_SLOPE * projections / 2)) / 2
        return hilbert_keys(np.minimum(cdf_values * 2**n_bits, 2**n_bits - 1), n_bits)
