"""NumPy operations on ragged arrays: many short segments stored contiguously in one flat array.

``offsets`` always has one more entry than the number of segments: segment ``i`` is
``values[offsets[i] : offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_to_offsets(segment_ids: np.ndarray, num_segments: int) -> np.ndarray:
    """Convert ascending per-value segment ids to offsets for ``num_segments`` segments."""
    return np.searchsorted(segment_ids, np.arange(num_segments + 1))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment; unsigned 64-bit sums wrap on overflow."""
    dtype = np.uint64 if values.dtype == np.uint64 else np.int64
    prefix_sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each segment in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, split_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that touch or overlap, except where ``split_mask`` forces a new span.

    Returns, for each merged span, the index of its first input span and its end position.
    """
    is_first = split_mask.copy()
    is_first[:1] = True
    is_first[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
    first_indices = np.flatnonzero(is_first)
    return first_indices, np.maximum.reduceat(ends, first_indices)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, because the lower 32 bits are used to store the index.
    Ties resolve to the lowest index.
    """
    packed_minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return (packed_minima & _LOW_32_MASK).view(np.int64)


def chunk_slices(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split consecutive items into chunks with a total length of roughly ``target_size``.

    Excluding its last item, each chunk is smaller than ``target_size``.
    """
    chunk_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // target_size)
    )
    return (
        slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(lengths)])
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
