"""Exact substring deduplication across a corpus using suffix arrays.

Merging the suffix arrays of all shards pairwise would take quadratic time, so the text is first
repartitioned to place equal substrings in the same shard or in consecutive shards:

1. Each substring has an *anchor*, a part of it selected by content alone. Anchors are counted across
   the corpus. A substring whose anchor occurs once cannot be a duplicate and is filtered out.
2. The remaining substrings are shuffled as passages by *route*, a partition key that depends only on
   the anchor. Rare anchors whose first occurrences are adjacent share a route, so a copied page
   stays in a few long passages.
3. Passages are sorted by route and position, then split into shards. Each shard's suffix and LCP
   arrays identify its duplicates, and its sorted substrings are merged by binary search with those
   of earlier shards on the same route.

An anchor's route holds at most ``HOT_ANCHOR_THRESHOLD`` passages. To avoid skew, substrings with a
*hot* anchor, such as a line on a third of all pages, are deduplicated within their block first, and
the remainder are partitioned by the hash of the full substring.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.llm.arrays import (
    GOLDEN_RATIO,
    to_list_array,
    to_struct_array,
    segment_ids_to_offsets,
    lengths_to_offsets,
    run_start_mask,
    chunk_slices,
    merge_spans,
    concat_ranges,
    segment_sums,
    sliding_argmin,
)
from racklake.llm.blocks import Block, BlockedCorpus, read_key_counts
from racklake.llm.suffix_arrays import (
    merge_sorted,
    split_first_and_repeat_starts,
    extract_substrings,
)
from racklake.llm.tables import read_corpus_table
from racklake.llm.texts import PREFIX_BYTE_MASKS, LANE_BYTES, Texts, byte_lengths

MIN_REPEAT_BYTES = 100
SHARD_BYTES = 1 << 17
# Anchors with more occurrences than this are treated as hot keys.
HOT_ANCHOR_THRESHOLD = 4_096

_ANCHORS_PER_ROUTE = 16
_SCAN_BYTES = 1 << 16
_MAX_PASSAGE_STARTS = 1 << 12
_PERIODIC_RUN_STARTS = 64

# A passage's byte range within its block. A passage with null text is a known duplicate.
_SPAN_SCHEMA = "block long, start long, end long"
_PASSAGE_SCHEMA = (
    f"route long, doc_id long, text_hash long, {_SPAN_SCHEMA}, text binary"
)


def _find_anchor_runs(
    texts: Texts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(starts, ends, anchors)`` for runs of consecutive substrings that share an anchor."""
    anchor_bytes = max(1, length * 2 // 5)
    window_size = length - anchor_bytes + 1
    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for offset in range(0, texts.size - length + 1, _SCAN_BYTES):
        count = min(_SCAN_BYTES, texts.size - length + 1 - offset)
        prefixes = texts.lanes[offset : offset + count + window_size - 1]
        prefix_hashes = (
            prefixes & PREFIX_BYTE_MASKS[min(anchor_bytes, LANE_BYTES)]
        ) * GOLDEN_RATIO
        minimizers = sliding_argmin(prefix_hashes, window_size)
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        positions = offset + minimizers[run_starts]
        text_idx = texts.owners(positions)
        starts = np.maximum(offset + run_starts, texts.bounds[text_idx])
        ends = np.minimum(
            offset + np.append(run_starts[1:], count),
            texts.bounds[text_idx + 1] - length + 1,
        )
        starts, ends, positions = (
            values[starts < ends] for values in (starts, ends, positions)
        )
        anchors = texts.hashes(positions, positions + anchor_bytes)
        # Periodic text has an anchor every few bytes. Two runs are enough to count it as repeated.
        is_new = run_start_mask(anchors)
        is_boundary = (
            is_new | np.roll(is_new, 1) | run_start_mask(starts // _PERIODIC_RUN_STARTS)
        )
        first_idx, ends = merge_spans(starts, ends, is_boundary)
        runs.append((starts[first_idx], ends, anchors[first_idx]))
    starts, ends, anchors = map(np.concatenate, zip(*runs))
    return starts, ends, anchors


def _runs_to_passages(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, routes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert runs of start offsets to byte ranges, merging adjacent runs with the same route."""
    is_boundary = (
        run_start_mask(routes)
        | run_start_mask(texts.owners(starts))
        | run_start_mask(starts // _MAX_PASSAGE_STARTS)
    )
    first_idx, ends = merge_spans(starts, ends, is_boundary)
    return starts[first_idx], ends + length - 1, routes[first_idx]


def _repeated_byte_ranges(
    shard: Texts, repeat_starts: np.ndarray, block_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map the substrings at ``repeat_starts`` to block-relative byte ranges and passage indices."""
    repeat_starts = np.sort(repeat_starts)
    passage_idx = shard.owners(repeat_starts)
    first_idx, ends = merge_spans(
        repeat_starts, repeat_starts + length, run_start_mask(passage_idx)
    )
    passage_idx = passage_idx[first_idx]
    shift = block_offsets[passage_idx] - shard.bounds[passage_idx]
    return repeat_starts[first_idx] + shift, ends + shift, passage_idx


def _route_passages(
    block: Block, census: pa.Table, length: int, crowd: int
) -> pa.Table:
    texts = block.texts

    def build_table(
        starts: np.ndarray, ends: np.ndarray, routes: np.ndarray, include_text: bool
    ) -> pa.Table:
        text_idx = texts.owners(starts)
        if include_text:
            chunks = chunk_slices(ends - starts, SHARD_BYTES)
            content = [
                texts.cut(starts[chunk], ends[chunk]).to_arrow() for chunk in chunks
            ]
        else:
            content = [pa.nulls(len(starts), pa.binary())]
        columns = {
            "route": routes.view(np.int64),
            "doc_id": block.doc_ids.take(text_idx),
            "text_hash": block.text_hashes.take(text_idx),
            "block": np.full(len(starts), block.number),
            "start": starts,
            "end": ends,
            "text": pa.chunked_array(content, pa.binary()),
        }
        return pa.table(columns)

    starts, ends, anchors = _find_anchor_runs(texts, length)
    anchor_stats = read_key_counts(anchors, census)
    counts = anchor_stats["totals"]
    anchor_groups = anchor_stats["homes"] // _ANCHORS_PER_ROUTE
    routes = np.where(
        counts > crowd // _ANCHORS_PER_ROUTE, anchors.view(np.int64), anchor_groups
    )
    is_shared = (counts > 1) & (counts <= crowd)
    is_hot = counts > crowd
    passages = _runs_to_passages(
        texts, starts[is_shared], ends[is_shared], routes[is_shared], length
    )
    tables = [build_table(*passages, include_text=True)]

    starts, ends, _ = _runs_to_passages(
        texts, starts[is_hot], ends[is_hot], is_hot[is_hot], length
    )
    for chunk in chunk_slices(ends - starts, SHARD_BYTES):
        shard = texts.cut(starts[chunk], ends[chunk])
        first_starts, repeat_starts = split_first_and_repeat_starts(shard, length)
        first_starts = concat_ranges(starts[chunk], ends[chunk])[first_starts]
        substring_hashes = texts.hashes(first_starts, first_starts + length)
        tables.append(
            build_table(
                first_starts, first_starts + length, substring_hashes, include_text=True
            )
        )
        span_starts, span_ends, _ = _repeated_byte_ranges(
            shard, repeat_starts, starts[chunk], length
        )
        tables.append(
            build_table(
                span_starts,
                span_ends,
                -1 - span_starts - (block.number << 32),
                include_text=False,
            )
        )
    return pa.concat_tables(tables)


def _find_repeats(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate byte ranges. Input passages must be sorted by route and position."""
    current_route = None
    seen = np.empty(0, f"S{length}")
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).select(["block", "start", "end"])
        batch = batch.filter(batch["text"].is_valid())
        for chunk in chunk_slices(byte_lengths(batch["text"]), shard_bytes):
            passages = batch[chunk]
            shard = Texts.of(passages["text"])
            routes = passages["route"].to_numpy()
            first_starts, repeat_starts = split_first_and_repeat_starts(shard, length)
            substring_routes = np.repeat(routes, np.diff(shard.bounds))[first_starts]
            if routes[0] == current_route:
                route_starts = first_starts[substring_routes == current_route]
                seen, is_duplicate = merge_sorted(
                    seen, extract_substrings(shard, route_starts, length)
                )
                repeat_starts = np.append(repeat_starts, route_starts[is_duplicate])
            if routes[-1] != current_route:
                current_route = routes[-1]
                seen = extract_substrings(
                    shard, first_starts[substring_routes == current_route], length
                )
            block_offsets = passages["start"].to_numpy()
            starts, ends, passage_idx = _repeated_byte_ranges(
                shard, repeat_starts, block_offsets, length
            )
            block_ids = passages["block"].take(passage_idx)
            yield pa.record_batch({"block": block_ids, "start": starts, "end": ends})


def _remove_spans(block: Block, spans: pa.Table) -> pa.Table:
    texts, spans = block.texts, spans.sort_by("start")
    starts = spans["start"].to_numpy()
    text_idx = texts.owners(starts)
    first_idx, ends = merge_spans(
        starts, spans["end"].to_numpy(), run_start_mask(text_idx)
    )
    starts = starts[first_idx]
    text_idx = text_idx[first_idx]
    span_offsets = segment_ids_to_offsets(text_idx, len(texts))

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    sizes = np.diff(texts.bounds)
    deduped = Texts(
        texts.data[keep_mask],
        lengths_to_offsets(sizes - segment_sums(ends - starts, span_offsets)),
    )
    removed = to_struct_array(
        start=starts - texts.bounds[text_idx], end=ends - texts.bounds[text_idx]
    )
    columns = {
        "doc_id": block.doc_ids,
        "n_bytes": sizes,
        "removed": to_list_array(removed, span_offsets),
        "kept": deduped.to_arrow(),
    }
    return pa.table(columns)


def deduplicate_substrings(
    docs_df: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Earlier means in a document with a lower ID, or at a lower offset in the same text. Substrings
    are matched against the original input and never span documents. Null IDs sort last. Rows that
    share an ID are separate documents ordered by text hash, so one copy of a duplicate row keeps
    its text.

    Each output row has ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes.
    A removal may split a multi-byte character. Null text is treated as empty. ``shard_bytes`` and
    ``crowd`` (the hot anchor threshold) only control partitioning and do not affect the result.
    """
    if length < 1:
        raise ValueError(f"The length must be positive, not {length}")
    corpus = BlockedCorpus(docs_df)
    anchor_counts = corpus.census(
        lambda texts: _find_anchor_runs(texts, length)[2], homes=True
    )
    duplicate_spans_df = (
        corpus.apply(
            anchor_counts,
            partial(_route_passages, length=length, crowd=crowd),
            _PASSAGE_SCHEMA,
        )
        .repartition("route")
        .sortWithinPartitions(
            "route", F.asc_nulls_last("doc_id"), "text_hash", "block", "start"
        )
        .mapInArrow(
            lambda batches: _find_repeats(batches, length, shard_bytes), _SPAN_SCHEMA
        )
    )
    output_schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return corpus.apply(duplicate_spans_df, _remove_spans, output_schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document duplication statistics and a SHA-256 digest of the deduplicated text."""
    return deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
