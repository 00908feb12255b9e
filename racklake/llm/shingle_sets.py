"""Conversion of documents to sets of word shingles, sorted by ascending document frequency.

A *token* packs a six-bit document frequency bucket above a shingle's hash, so sorting tokens gives
a global rarest-first order. Shingles that occur in only one document cannot match, so they count
toward a set's size but are not stored.
"""

from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from racklake.llm.arrays import (
    GOLDEN_RATIO,
    to_list_array,
    segment_ids_to_offsets,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    sort_segments,
    segment_sums,
)
from racklake.llm.blocks import Block, BlockedCorpus, read_key_counts
from racklake.llm.texts import NOT_SPACE, Texts

HASH_BITS = 57
# Number of buckets per doubling of document frequency; bucket 0 means a single document.
STEPS_PER_DOUBLING = 2


def _hash_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and the per-text offsets into them."""
    words = texts.lowered().words(NOT_SPACE)
    starts = words.window_starts(width)
    hashes = words.ngrams(width)[starts]
    text_indices = words.owners[starts]

    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_hashes = np.zeros(len(short_texts), np.uint64)
    for word_index in range(width - 1):
        has_word = words.counts[short_texts] > word_index
        word_hashes = words.hashes[words.bounds[short_texts[has_word]] + word_index]
        short_hashes[has_word] = mix64(
            short_hashes[has_word] + word_hashes + GOLDEN_RATIO
        )
    positions = np.searchsorted(text_indices, short_texts)
    hashes = np.insert(hashes, positions, short_hashes)
    text_indices = np.insert(text_indices, positions, short_texts)

    sort_segments(hashes, segment_ids_to_offsets(text_indices, len(texts)))
    is_distinct = run_start_mask(hashes) | run_start_mask(text_indices)
    return hashes[is_distinct], segment_ids_to_offsets(
        text_indices[is_distinct], len(texts)
    )


def _build_ordered_sets(
    block: Block, census: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    hashes, offsets = _hash_shingles(block.texts, width)
    doc_freqs = read_key_counts(hashes, census)["totals"]
    freq_buckets = (np.log2(doc_freqs) * STEPS_PER_DOUBLING).astype(np.int64)
    tokens = freq_buckets << HASH_BITS | (hashes >> (64 - HASH_BITS)).view(np.int64)

    sizes = np.diff(offsets)
    n_shared = segment_sums(doc_freqs > 1, offsets)
    can_match = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    digests = [
        blake2b(hashes[start:end], digest_size=16).digest() if needs_digest else None
        for (start, end), needs_digest in zip(
            pairwise(offsets.tolist()), can_match.tolist()
        )
    ]
    tokens, offsets = tokens[
        np.repeat(can_match, sizes) & (doc_freqs > 1)
    ], lengths_to_offsets(n_shared * can_match)
    sort_segments(tokens, offsets)
    columns = {
        "doc_id": block.doc_ids,
        "text_hash": block.text_hashes,
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "tokens": to_list_array(tokens, offsets),
    }
    return pa.table(columns)


def shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's ``doc_id`` and ``text_hash`` with its set's ``size``, ``digest`` and ``tokens``.

    Most documents have too many unshared shingles to reach the similarity ``threshold`` with any
    other document. These get a null digest and an empty token array.
    """
    corpus = BlockedCorpus(docs)
    return corpus.apply(
        corpus.census(lambda texts: _hash_shingles(texts, width)[0]),
        partial(_build_ordered_sets, width=width, threshold=threshold),
        "doc_id long, text_hash long, size long, digest binary, tokens array<long>",
    )
