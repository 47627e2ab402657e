"""Small NumPy and Arrow idioms for the work inside a task."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers, as unsigned values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of every value among the distinct values, and those."""
    return pd.factorize(values, size_hint=min(len(values), 2**16))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of several consecutive groups."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of equal values."""
    begins = np.ones(len(values), dtype=bool)
    begins[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(values))


def find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the stop of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def spans_to_mask(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A mask of the positions that lie in any of the spans."""
    opened = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(opened[:length]) > 0


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row that each is in."""
    sizes = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.asarray(pc.list_flatten(lists)), np.repeat(np.arange(len(sizes)), sizes)


def build_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """A list column whose rows hold consecutive groups of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
