"""Toxicity scoring with logistic regression over hashed unigrams, bigrams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013). Per-coordinate learning rates let it
learn a rare slur from a few examples, while L1 regularization keeps weights without consistent
evidence at exactly zero. Typically only a few hundred of the four million need to be broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.llm.arrays import (
    GOLDEN_RATIO,
    segment_ids_to_offsets,
    run_start_mask,
    chunk_slices,
    mix64,
    sigmoid,
)
from racklake.llm.tables import (
    is_held_out,
    sample_labelled_documents,
    read_corpus_table,
)
from racklake.llm.texts import (
    ALPHANUMERIC,
    CHUNK_BYTES,
    PREFIX_BYTE_MASKS,
    Texts,
    byte_lengths,
    apply_text_udf,
)

THRESHOLD = 0.3

# Each feature type has its own hash range, so the far more numerous word pairs cannot collide with
# unigrams. Stems (fixed-length word prefixes) generalize across forms of the same word.
_WORDS, _PAIRS, _SKIP_GRAMS, _STEMS, _CONSTANT = range(5)
# Feature values by type. A smaller value needs more evidence to overcome the L1 penalty.
_VALUES = np.array([1, 0.25, 0.25, 0.5, 1])
_SLOT_BITS = 20
_STEM_BYTES = 5
_INTERCEPT = _CONSTANT << _SLOT_BITS


@dataclass(frozen=True)
class FtrlSettings:
    """Standard FTRL-proximal hyperparameters and training sample limits.

    At most ``max_examples`` labelled IDs are used. They are split into partitions of about
    ``examples_per_learner``, one per learner. Learners train in parallel and their weights are
    averaged.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.01
    epochs: int = 3
    max_examples: int = 65_536
    examples_per_learner: int = 16_384


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: IDs of features with nonzero weights, and their log-odds contributions."""

    slots: np.ndarray
    weights: np.ndarray


class FtrlLearner:
    """An online FTRL-proximal learner that derives weights from two per-feature accumulators.

    ``pull`` and ``squares`` correspond to ``z`` and ``n`` in the paper.
    """

    def __init__(self, settings: FtrlSettings, num_features: int):
        self.settings = settings
        self.pull = np.zeros(num_features)
        self.squares = np.zeros(num_features)

    def weights(self, feature_ids: np.ndarray) -> np.ndarray:
        """Compute the current weights of the given features."""
        settings = self.settings
        z = self.pull[feature_ids]
        denominator = (
            settings.beta + np.sqrt(self.squares[feature_ids])
        ) / settings.alpha + settings.l2
        return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / denominator

    def learn(self, feature_ids: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the accumulators with one training example. ``feature_ids`` must be distinct."""
        weights = self.weights(feature_ids)
        n_old = self.squares[feature_ids]
        gradient = (sigmoid((weights * values).sum()) - label) * values
        n_new = n_old + gradient**2
        sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.settings.alpha
        self.pull[feature_ids] += gradient - sigma * weights
        self.squares[feature_ids] = n_new


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature IDs and their text indices, sorted by text."""
    words = texts.lowered().words(ALPHANUMERIC)

    def pack_keys(
        feature_type: int, word_idx: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        feature_ids = (mix64(hashes) >> (64 - _SLOT_BITS)).view(np.int64) + (
            feature_type << _SLOT_BITS
        )
        return words.owners[word_idx] << 32 | feature_ids

    long_words = np.flatnonzero(words.ends - words.starts >= _STEM_BYTES)
    key_arrays = [
        np.arange(len(texts)) << 32 | _INTERCEPT,
        pack_keys(_WORDS, words.window_starts(1), words.hashes),
        pack_keys(
            _STEMS,
            long_words,
            words.texts.lanes[words.starts[long_words]]
            & PREFIX_BYTE_MASKS[_STEM_BYTES],
        ),
    ]
    for feature_type, distance in ((_PAIRS, 1), (_SKIP_GRAMS, 2)):
        word_idx = words.window_starts(distance + 1)
        pair_hashes = (
            words.hashes[word_idx] * GOLDEN_RATIO + words.hashes[word_idx + distance]
        )
        key_arrays.append(pack_keys(feature_type, word_idx, pair_hashes))
    sorted_keys = np.sort(np.concatenate(key_arrays))
    distinct_keys = sorted_keys[run_start_mask(sorted_keys)]
    return distinct_keys & 0xFFFFFFFF, distinct_keys >> 32


def _values(feature_ids: np.ndarray) -> np.ndarray:
    return _VALUES[feature_ids >> _SLOT_BITS]


def train_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    If there are too few examples to learn any nonzero weight, the model scores every text as 0.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = FtrlLearner(settings, _INTERCEPT + 1)
        for batch in batches:
            for chunk in chunk_slices(byte_lengths(batch["text"]), CHUNK_BYTES):
                feature_ids, text_idx = _features(Texts.of(batch["text"][chunk]))
                values = _values(feature_ids)
                labels = batch["label"][chunk].to_pylist()
                spans = pairwise(segment_ids_to_offsets(text_idx, len(labels)))
                for (start, end), label in zip(spans, labels):
                    learner.learn(feature_ids[start:end], values[start:end], label)
        feature_ids = np.flatnonzero(np.abs(learner.pull) > settings.l1)
        yield pa.record_batch(
            {
                "slot": feature_ids,
                "weight": learner.weights(feature_ids) * _values(feature_ids),
            }
        )

    num_labelled = labels_df.filter(F.col("toxic").isNotNull()).count()
    num_learners = max(
        1,
        ceil(min(num_labelled, settings.max_examples) / settings.examples_per_learner),
    )
    weights = (
        sample_labelled_documents(docs_df, labels_df, "toxic", settings.max_examples)
        .repartitionById(num_learners, F.pmod("draw", F.lit(num_learners)).cast("int"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(settings.epochs))))
        .sortWithinPartitions("epoch", F.xxhash64("draw", "epoch"))
        .select("text", "label")
        .mapInArrow(train_partition, "slot long, weight double")
        .groupBy("slot")
        .agg((F.sum("weight") / num_learners).alias("weight"))
        .toArrow()
        .sort_by("slot")
    )
    if not len(weights):
        return ToxicityModel(np.array([_INTERCEPT]), np.array([-np.inf]))
    return ToxicityModel(weights["slot"].to_numpy(), weights["weight"].to_numpy())


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the predicted probability that each document is toxic.

    A text without words is scored by the intercept alone.
    """
    return docs_df.withColumn("toxicity", _toxicity(docs_df.sparkSession, model))


def without_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, leaving the schema unchanged."""
    return docs_df.filter(_toxicity(docs_df.sparkSession, model) < threshold)


def _toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast((model.slots, model.weights))

    def score_batch(texts: Texts) -> pa.Array:
        model_features, weights = broadcast_model.value
        feature_ids, text_idx = _features(texts)
        in_model = np.isin(feature_ids, model_features, kind="table")
        contributions = weights[np.searchsorted(model_features, feature_ids[in_model])]
        return pa.array(
            sigmoid(np.bincount(text_idx[in_model], contributions, len(texts))),
            pa.float64(),
        )

    return apply_text_udf(score_batch, "double")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the labelled documents in ``data_dir``, excluding the holdout split."""
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs_df, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
