"""Detect benchmark passages in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum k-gram hash in each window of
words. The selection depends only on the window, so two texts that share a window share its
fingerprint. Documents and benchmark items are joined on fingerprint, and each candidate match is
extended word by word in both directions. Each fingerprint carries the context words that a window
around it can cover, so full texts are never shuffled and hash collisions cannot cause false matches.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.llm.arrays import (
    to_list_array,
    to_struct_array,
    segment_ids_to_offsets,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    concat_ranges,
    sliding_argmin,
)
from racklake.llm.tables import document_key, read_corpus_table
from racklake.llm.texts import ALPHANUMERIC, Texts, Words, apply_text_udf
from racklake.operators.joins import (
    Lookup,
    broadcast_if_small,
    join_lookup,
    join_skew_aware,
)
from racklake.sources.workspace import written

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words matches the benchmark.
TOLERATED_RATIO = 20

# Document fingerprints are pre-filtered against a bitmap of benchmark fingerprints before they leave
# their task. The bitmap is capped at 16 MiB; a huge benchmark only adds false positives to the join.
_BITS_PER_FINGERPRINT = 1 << 10
_MAX_BITMAP_BITS = 1 << 27

_FINGERPRINT_FIELDS = "fingerprint: long, span: int, place: int, before: array<binary>, onward: array<binary>"
_FINGERPRINTED_TEXT_SCHEMA = (
    f"struct<n_words: long, marks: array<struct<{_FINGERPRINT_FIELDS}>>>"
)


def winnow(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return start positions and fingerprints of k-grams, at least one per ``span``-word window."""
    k = ceil(span * 0.6)
    hashes = words.ngrams(k)
    positions = sliding_argmin(hashes, span - k + 1)[words.window_starts(span)]
    positions = positions[run_start_mask(positions)]
    return positions, mix64(hashes[positions] + np.uint64(span)).view(np.int64)


def _fingerprints_with_context(
    words: Words, winnowed: Sequence[tuple[int, np.ndarray, np.ndarray]]
) -> pa.Array:
    """Return each text's word count and its ``winnowed`` fingerprints with their context words."""
    positions = np.concatenate([positions for _, positions, _ in winnowed])
    order = np.argsort(positions, kind="stable")
    positions = positions[order]
    spans = np.concatenate(
        [np.full(len(starts), span) for span, starts, _ in winnowed]
    )[order]
    text_ids = words.owners[positions]

    def slice_words(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        indices = concat_ranges(starts, ends)
        word_bytes = words.texts.cut(
            words.starts[indices], words.ends[indices]
        ).to_arrow()
        return to_list_array(word_bytes, lengths_to_offsets(ends - starts))

    fingerprints = to_struct_array(
        fingerprint=np.concatenate([hashes for _, _, hashes in winnowed])[order],
        span=spans.astype(np.int32),
        place=(positions - words.bounds[text_ids]).astype(np.int32),
        before=slice_words(
            np.maximum(positions - spans // 2, words.bounds[text_ids]), positions
        ),
        onward=slice_words(
            positions, np.minimum(positions + spans, words.bounds[text_ids + 1])
        ),
    )
    by_text = to_list_array(
        fingerprints, segment_ids_to_offsets(text_ids, len(words.texts))
    )
    return to_struct_array(n_words=words.counts, marks=by_text)


def _benchmark_fingerprints(benchmark: DataFrame, window_size: int) -> DataFrame:
    def fingerprint_texts(texts: Texts) -> pa.Array:
        words = texts.lowered().words(ALPHANUMERIC)
        item_spans = np.minimum(words.counts, window_size)
        winnowed = []
        for span in {window_size, *item_spans.tolist()} - {0}:
            positions, fingerprints = winnow(words, span)
            is_item_span = item_spans[words.owners[positions]] == span
            winnowed.append((span, positions[is_item_span], fingerprints[is_item_span]))
        return _fingerprints_with_context(words, winnowed)

    fingerprinted = benchmark.select(
        "item_id",
        apply_text_udf(fingerprint_texts, _FINGERPRINTED_TEXT_SCHEMA).alias("marked"),
    )
    return (
        fingerprinted.select("item_id", F.inline("marked.marks"))
        .drop("place")
        .distinct()
    )


def _build_fingerprint_bitmap(
    item_fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    n_bits = min(_MAX_BITMAP_BITS, _BITS_PER_FINGERPRINT << n_fingerprints.bit_length())
    cells = (
        item_fingerprints.select(
            F.col("fingerprint").bitwiseAND(n_bits - 1).alias("bit")
        )
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("content"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["content"].to_numpy()
    return bitmap


def _document_fingerprints(
    docs: DataFrame, item_fingerprints: DataFrame, window_size: int
) -> DataFrame:
    n_fingerprints, item_spans = item_fingerprints.agg(
        F.count("*"), F.collect_set("span")
    ).first()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(item_fingerprints, n_fingerprints)
    )

    def fingerprint_texts(texts: Texts) -> pa.Array:
        words = texts.lowered().words(ALPHANUMERIC)
        bitmap = broadcast_bitmap.value
        winnowed = []
        for span in {window_size, *item_spans}:
            positions, fingerprints = winnow(words, span)
            bit_indices = fingerprints & (64 * len(bitmap) - 1)
            may_match = (bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            winnowed.append((span, positions[may_match], fingerprints[may_match]))
        return _fingerprints_with_context(words, winnowed)

    fingerprinted = docs.select(
        document_key().alias("key"),
        apply_text_udf(fingerprint_texts, _FINGERPRINTED_TEXT_SCHEMA).alias("marked"),
    )
    return fingerprinted.select("key", "marked.*")


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into contiguous, end-exclusive spans."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    tolerated_ratio: int = TOLERATED_RATIO,
) -> DataFrame:
    """For each row of ``docs``, find the words in any window shared with a ``benchmark`` text.

    Words are runs of letters and digits, with A to Z lowercased. An item with fewer words than
    ``window_size`` is a single window, and an item with no words matches nothing. Returns
    ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``hit_spans`` (end-exclusive word positions),
    ``item_ids`` and ``contaminated``. ``item_ids`` is deduplicated; items with a null ``item_id``
    still match but are not listed. Null and empty texts have no words and are never contaminated,
    and duplicate rows get identical results.
    """
    item_lookup = Lookup.of(_benchmark_fingerprints(benchmark, window_size))
    doc_fingerprints = written(
        _document_fingerprints(docs, item_lookup.rows, window_size)
    )
    candidates = join_skew_aware(
        doc_fingerprints.select("key", F.inline("marks")),
        item_lookup.named(
            "item_id", "fingerprint", "span", "item_before", "item_onward"
        ),
        ["fingerprint", "span"],
        spread=F.col("key"),
    )
    start = F.col("place") - _common_prefix_length(
        F.reverse("before"), F.reverse("item_before")
    )
    end = F.col("place") + _common_prefix_length(F.col("onward"), F.col("item_onward"))
    covered_positions = F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    hits = (
        candidates.select(
            "key", "item_id", "span", start.alias("start"), end.alias("end")
        )
        .filter(F.col("end") - F.col("start") >= F.col("span"))
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(covered_positions)).alias("places"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    hit_positions = F.coalesce("places", F.array())
    n_hit = F.size(hit_positions).cast("long")
    return join_lookup(doc_fingerprints.drop("marks"), hits, ["key"], "left").select(
        "key.*",
        "n_words",
        n_hit.alias("n_hit"),
        _positions_to_spans(hit_positions).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * tolerated_ratio >= F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the columns unchanged."""
    contaminated = find_contamination(docs, benchmark).filter("contaminated")
    contaminated_keys = broadcast_if_small(
        contaminated.select(F.struct("doc_id", "text_hash").alias("key"))
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "anti").select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
