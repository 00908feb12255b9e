"""Suffix array construction and duplicate substring detection for a shard of texts.

Suffixes stop at text boundaries. Equal suffixes are ordered by position, as if each text ended in a
unique sentinel character.
"""

import numpy as np

from racklake.llm.arrays import run_start_mask
from racklake.llm.texts import PREFIX_BYTE_MASKS, LANE_BYTES, Texts

# Each sort key packs two ranks and a position, so a pass needs only a single integer sort.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 1 << _POSITION_BITS
_INITIAL_DEPTH = 5


def _suffix_lengths(shard: Texts) -> np.ndarray:
    return np.repeat(shard.bounds[1:], np.diff(shard.bounds)) - np.arange(shard.size)


def suffix_array(shard: Texts) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` bytes form a group, ranked by its first index in the
    array. Sorting a group by the ranks ``depth`` bytes ahead doubles the depth. Singleton groups
    are fully sorted and are skipped in later passes.
    """
    if shard.size > MAX_SHARD_BYTES:
        raise ValueError(
            f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {shard.size}"
        )
    lengths = _suffix_lengths(shard)
    depth = _INITIAL_DEPTH
    indices = suffixes = np.arange(shard.size)
    order = np.empty_like(indices)
    ranks = np.empty_like(indices)
    prefix_lengths = np.minimum(lengths, depth)
    keys = (
        shard.lanes[:-1] & PREFIX_BYTE_MASKS[prefix_lengths]
    ).byteswap() >> _POSITION_BITS
    keys = keys.view(np.int64) | prefix_lengths
    while len(indices):
        packed = np.sort((keys << _POSITION_BITS | suffixes).view(np.uint64)).view(
            np.int64
        )
        suffixes = packed & (MAX_SHARD_BYTES - 1)
        is_group_start = run_start_mask(packed >> _POSITION_BITS)
        groups = np.maximum.accumulate(indices * is_group_start)
        order[indices], ranks[suffixes] = suffixes, groups
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        groups = groups[unsorted]
        next_ranks = ranks.take(suffixes + depth, mode="clip") + MAX_SHARD_BYTES
        keys = groups << (_POSITION_BITS + 1) | np.where(
            lengths[suffixes] > depth, next_ranks, suffixes
        )
        depth *= 2
    return order


def lcp_array(shard: Texts, order: np.ndarray) -> np.ndarray:
    """Compute each sorted suffix's longest common prefix (LCP) length with its predecessor.

    In text order, a suffix's match never ends before that of the suffix one byte earlier (Kasai et
    al., 2001). When their predecessors are also one byte apart, the match is reused, so bytes are
    compared only at the few remaining positions.
    """
    if not shard.size:
        return order
    lengths = np.append(_suffix_lengths(shard), 0)
    previous = np.empty_like(order)
    previous[order] = np.append(shard.size, order[:-1])
    max_lcp = np.minimum(lengths[:-1], lengths[previous])
    match_continues = (max_lcp > 1) & (shard.data[: shard.size] == shard.data[previous])
    pending = np.flatnonzero(
        np.append(True, ~match_continues[:-1] | (previous[1:] != previous[:-1] + 1))
    )
    match_ends = np.zeros_like(order)
    matched_bytes = 0
    while len(pending):
        diff_bits = (
            shard.lanes[pending + matched_bytes]
            ^ shard.lanes[previous[pending] + matched_bytes]
        )
        equal_bytes = (
            np.bitwise_count((diff_bits - 1) & ~diff_bits).astype(np.int64) // 8
        )
        match_ends[pending] = pending + np.minimum(
            matched_bytes + equal_bytes, max_lcp[pending]
        )
        matched_bytes += LANE_BYTES
        pending = pending[(diff_bits == 0) & (max_lcp[pending] > matched_bytes)]
    return np.maximum.accumulate(match_ends)[order] - order


def split_first_and_repeat_starts(
    shard: Texts, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the start offsets of ``length``-byte substrings into first occurrences and repeats.

    First occurrences are returned in lexicographic order of their substrings.
    """
    order = suffix_array(shard)
    is_full_length = _suffix_lengths(shard)[order] >= length
    starts = order[is_full_length]
    is_new = lcp_array(shard, order)[is_full_length] < length
    first_starts = np.minimum.reduceat(starts, np.flatnonzero(is_new))
    return first_starts, starts[starts != first_starts[np.cumsum(is_new) - 1]]


def extract_substrings(shard: Texts, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the ``length`` bytes at each start offset as a searchable fixed-width NumPy array."""
    count = max(0, shard.size - length + 1)
    return np.ndarray(count, f"S{length}", shard.data, strides=1)[starts]


def merge_sorted(
    existing: np.ndarray, incoming: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted arrays of distinct strings using binary search.

    Return the merged array and a mask of the ``incoming`` strings already in ``existing``.
    """
    if not len(existing):
        return incoming, np.zeros(len(incoming), bool)
    positions = np.searchsorted(existing, incoming)
    is_duplicate = existing.take(positions, mode="clip") == incoming
    return (
        np.insert(existing, positions[~is_duplicate], incoming[~is_duplicate]),
        is_duplicate,
    )
