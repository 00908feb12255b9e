"""Vectorized text processing over a contiguous UTF-8 buffer, avoiding per-word Python loops."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from racklake.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    chunk_slices,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from racklake.llm.tables import text_or_empty

# Bytes of text a task processes at a time. A single longer text is processed whole.
CHUNK_BYTES = 1 << 19
LANE_BYTES = 8
# Bit masks that select the first 0 to 8 bytes of a 64-bit lane.
PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(LANE_BYTES + 1)], np.uint64
)


def byte_class(members: bytes) -> np.ndarray:
    """Build a Boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
# Assumes lowercased text. All non-ASCII characters count as letters.
ALPHANUMERIC = byte_class(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)


@dataclass
class Texts:
    """A batch of texts concatenated in ``data``, followed by ``LANE_BYTES`` of zero padding."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        bounds = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(np.pad(data, (0, LANE_BYTES)), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def size(self) -> int:
        """The total size of all texts in bytes."""
        return int(self.bounds[-1])

    @property
    def lanes(self) -> np.ndarray:
        """A view of the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(self.size + 1, "<u8", self.data, strides=1)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract byte ranges into a new batch with one text per range."""
        data = self.data[concat_ranges(starts, ends)]
        return Texts(np.pad(data, (0, LANE_BYTES)), lengths_to_offsets(ends - starts))

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the full contents of each byte range."""
        lengths = ends - starts
        hash_sums = mix64(
            self.lanes[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, LANE_BYTES)]
        )
        long_ranges = np.flatnonzero(lengths > LANE_BYTES)
        extra_lanes = (lengths[long_ranges] - 1) // LANE_BYTES
        lane_idx = concat_ranges(np.ones_like(extra_lanes), extra_lanes + 1)
        positions = np.repeat(starts[long_ranges], extra_lanes) + lane_idx * LANE_BYTES
        valid_bytes = np.minimum(
            np.repeat(ends[long_ranges], extra_lanes) - positions, LANE_BYTES
        )
        lanes = (
            self.lanes[positions] & PREFIX_BYTE_MASKS[valid_bytes]
        ) + lane_idx.view(np.uint64) * GOLDEN_RATIO
        hash_sums[long_ranges] += segment_sums(
            mix64(lanes), lengths_to_offsets(extra_lanes)
        )
        return mix64(hash_sums + lengths.astype(np.uint64))

    def words(self, word_bytes: np.ndarray) -> "Words":
        """Tokenize into maximal runs of bytes in a ``byte_class``, splitting at text boundaries."""
        in_word = word_bytes.take(self.data[: self.size])
        continues_word = np.zeros(self.size + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass
class Words:
    """Byte ranges of the words in a batch of texts. ``bounds`` holds the per-text word offsets."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends)

    def ngrams(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words, including those that cross text boundaries."""
        count = max(0, len(self.starts) - length + 1)
        combined = self.hashes[:count].copy()
        for offset in range(1, length):
            combined *= GOLDEN_RATIO
            combined += self.hashes[offset : offset + count]
        return mix64(combined)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start indices of ``length``-word windows that fit within a single text."""
        end_text_idx = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_idx)] == end_text_idx)


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each value in an Arrow text column."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def apply_text_udf(func: Callable[[Texts], pa.Array], return_type: str) -> Column:
    """Apply a vectorized function to the ``text`` column as an Arrow UDF, one chunk at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(byte_lengths(batch), CHUNK_BYTES):
                yield func(Texts.of(batch[chunk]))

    return F.arrow_udf(process_batches, return_type)(text_or_empty().cast("binary"))
