"""Document quality scoring based on text statistics.

Two fixed rules reject documents that are too short or too repetitive. Boosted trees trained on
labelled documents classify the rest. Monotonic constraints ensure that more symbols, capitals,
exclamations or repetition never increase a score.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from racklake.llm.arrays import (
    GOLDEN_RATIO,
    to_struct_array,
    run_start_mask,
    segment_sums,
)
from racklake.llm.boosted_trees import BoostingSettings, Forest, fit_forest
from racklake.llm.tables import (
    is_held_out,
    sample_labelled_documents,
    read_corpus_table,
)
from racklake.llm.texts import NOT_SPACE, Texts, Words, byte_class, apply_text_udf

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MIN_QUALITY = 0.5
MAX_EXAMPLES = 50_000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each feature is a ratio of two statistics: (numerator, denominator, monotonic constraint).
FEATURES = (
    ("n_words", "one", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_short_words", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("n_digits", "word_chars", 0),
    ("n_symbols", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
)

_COUNTED_BYTES = {
    "word_chars": NOT_SPACE & ~byte_class(bytes(range(0x80, 0xC0))),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": byte_class(b"0123456789"),
    "n_stops": byte_class(b".,"),
    "n_exclamations": byte_class(b"!?"),
}
_SHORT_WORD_BYTES = 3


def _find_duplicate_hashes(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of all but one occurrence of each hash per text, and a matching index for each."""
    keys = hashes + text_indices.view(np.uint64) * GOLDEN_RATIO
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(~run_start_mask(keys[order]))
    return order[duplicate_positions], order[duplicate_positions - 1]


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    duplicate_pairs = _find_duplicate_hashes(
        words.ngrams(REPEAT_WINDOW)[starts], words.owners[starts]
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        starts[np.concatenate(duplicate_pairs), None] + np.arange(REPEAT_WINDOW)
    ] = True
    return segment_sums(is_repeated, words.bounds)


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Return per-text counts keyed by statistic name. Words and lines are compared by 64-bit hashes."""

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        is_match = np.frombuffer(content.translate(byte_mask.tobytes()), bool)
        return np.diff(np.searchsorted(np.flatnonzero(is_match), texts.bounds))

    content = texts.data.tobytes()
    words = texts.words(NOT_SPACE)
    lines = texts.words(~byte_class(b"\n"))
    has_word = np.less(*np.searchsorted(words.starts, [lines.starts, lines.ends]))
    line_text_indices = lines.owners[has_word]
    duplicate_lines, _ = _find_duplicate_hashes(
        lines.hashes[has_word], line_text_indices
    )
    duplicate_words, _ = _find_duplicate_hashes(words.hashes, words.owners)
    return {
        "one": np.ones(len(texts)),
        "n_words": words.counts,
        "n_short_words": segment_sums(
            words.ends - words.starts <= _SHORT_WORD_BYTES, words.bounds
        ),
        "n_distinct_words": words.counts
        - count_per_text(words.owners[duplicate_words]),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": count_per_text(line_text_indices),
        "n_dup_lines": count_per_text(line_text_indices[duplicate_lines]),
        **{name: count_bytes(byte_mask) for name, byte_mask in _COUNTED_BYTES.items()},
    }


def _build_feature_matrix(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [stats[numer] / np.maximum(stats[denom], 1) for numer, denom, _ in FEATURES]
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train a quality model on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Only the features of at most ``max_examples`` sampled documents are collected to the driver.
    With no training examples, the model accepts every document.
    """

    def extract_features(texts: Texts) -> pa.Array:
        return pa.array(
            list(_build_feature_matrix(text_statistics(texts))), pa.list_(pa.float64())
        )

    examples = (
        sample_labelled_documents(docs, labels, "quality", max_examples)
        .select(
            "draw",
            "label",
            apply_text_udf(extract_features, "array<double>").alias("features"),
        )
        .toArrow()
        .sort_by("draw")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    constraints = [constraint for _, _, constraint in FEATURES]
    return fit_forest(features, examples["label"].to_numpy(), constraints, settings)


def score_quality(
    docs: DataFrame, forest: Forest, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``quality`` score.

    Null or empty text has all-zero counts, so it fails the minimum length rule.
    """

    def score_batch(texts: Texts) -> pa.Array:
        stats = text_statistics(texts)
        n_words = stats["n_words"]
        quality = forest.chances(_build_feature_matrix(stats))
        is_repetitive = 100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
        base_failed = (n_words < MIN_WORDS) | is_repetitive
        return to_struct_array(
            **{name: stats[name] for name in COUNT_COLUMNS},
            base_failed=base_failed,
            kept=~base_failed & (quality >= min_quality),
            quality=quality,
        )

    count_fields = "".join(f"{name}: long, " for name in COUNT_COLUMNS)
    schema = (
        f"struct<{count_fields}base_failed: boolean, kept: boolean, quality: double>"
    )
    scored = docs.select("doc_id", apply_text_udf(score_batch, schema).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_quality(docs, train_quality(docs, train_labels))
