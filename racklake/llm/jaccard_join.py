"""Exact Jaccard join on word shingles using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

When all sets are sorted by ascending token frequency, two similar sets must share a token within
their short prefixes. Prefixes are joined on token and pruned with length, positional and suffix
filters, and each remaining pair is verified once. Identical sets are deduplicated before the join.

A million near-duplicates produce half a trillion edges, but any spanning tree yields the same
connected components (the ``class`` column). Each set is therefore first compared with one pivot set
per token. After that, only sets from different components are joined, which still finds every edge
that could merge two components.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    offsets_to_segment_ids,
    concat_ranges,
)
from racklake.llm.shingle_sets import HASH_BITS, STEPS_PER_DOUBLING, shingle_sets
from racklake.llm.tables import document_key, read_corpus_table
from racklake.operators.columns import evaluate_once
from racklake.operators.components import connected_components
from racklake.operators.joins import (
    Lookup,
    broadcast_if_small,
    join_lookup,
    join_skew_aware,
    join_salted,
)
from racklake.sources.workspace import written

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = Fraction(4, 5)
# Target number of documents per salt bucket when splitting a token's postings.
DOCUMENTS_PER_PART = 2_048

# The suffix filter bins the tokens after a posting by their low bits and compares the bin counts.
_SUFFIX_BINS = [f"bin_{i}" for i in range(16)]
# ``rest`` is the number of tokens remaining in the set, including the posting's token.
_POSTING_SCHEMA = {
    "set_id": "long",
    "size": "long",
    "rest": "long",
    **dict.fromkeys(_SUFFIX_BINS, "int"),
}


def _prefix_postings(batch: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Emit a posting per prefix token: any token that could be the first match with a similar set."""
    tokens = batch["tokens"].flatten().to_numpy()
    sizes = batch["size"].to_numpy()
    offsets = lengths_to_offsets(batch["tokens"].value_lengths().to_numpy())
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    positions = concat_ranges(offsets[:-1], offsets[1:] - min_overlap + 1)
    set_indices = offsets_to_segment_ids(offsets)[positions]
    columns = {
        "token": tokens[positions],
        "set_id": batch["set_id"].take(set_indices),
        "size": sizes[set_indices],
        "rest": offsets[set_indices + 1] - positions,
    }
    bins = tokens % len(_SUFFIX_BINS)
    for bin_index, name in enumerate(_SUFFIX_BINS):
        cumulative_counts = np.cumsum(bins == bin_index, dtype=np.int32)
        columns[name] = (
            cumulative_counts[offsets[set_indices + 1] - 1]
            - cumulative_counts[positions]
        )
    return pa.record_batch(columns)


class JaccardJoin:
    """Similarity self-join that materialises a corpus's distinct shingle sets and their prefixes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words forms a single shingle. A null text or one with no words matches nothing. Two
    sets match if their Jaccard similarity is greater than or equal to ``threshold``. Shingles are
    compared by 57-bit hashes. ``documents_per_part`` affects only partitioning, not the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: Fraction = SIMILARITY_THRESHOLD,
        documents_per_part: int = DOCUMENTS_PER_PART,
    ):
        threshold = Fraction(threshold).limit_denominator(10_000)
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and up to 1"
            )
        self._over = threshold.numerator
        self._under = threshold.denominator
        approx_doc_freq = F.pow(
            2.0, F.shiftright("token", HASH_BITS) / STEPS_PER_DOUBLING
        )
        self._parts = F.ceil(approx_doc_freq / documents_per_part)

        def generate_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in chunk_slices(batch["size"].to_numpy(), 1 << 17):
                    yield _prefix_postings(batch[row_slice], threshold)

        self._members = written(shingle_sets(docs, width, threshold))
        self._sets = Lookup.of(
            self._members.filter(F.col("digest").isNotNull())
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("least_id"), F.first("tokens").alias("tokens"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        fields = ", ".join(f"{name} {dtype}" for name, dtype in _POSTING_SCHEMA.items())
        distinct_sets = self._sets.rows.select("set_id", "size", "tokens")
        self._postings = written(
            distinct_sets.mapInArrow(generate_postings, f"token long, {fields}")
        )

    def classes(self) -> DataFrame:
        """Assign each row to a connected component of near-duplicates.

        Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_first``.
        ``component_id`` is the minimum ID in the row's component, and is null only if all its IDs
        are null. ``is_first`` flags one (ID, text) pair per component: the lowest ID, nulls last,
        with ties broken by the lowest text hash.
        """
        pivot_pairs = written(self._filtered(self._central_candidates()))
        labels = Lookup.of(connected_components(self._verified(pivot_pairs)))
        candidates = self._candidates_across_classes(
            self._with_class(self._postings, labels)
        )
        new_pairs = written(
            self._filtered(candidates).join(pivot_pairs, pivot_pairs.columns, "anti")
        )
        if not new_pairs.isEmpty():
            edges = self._verified(new_pairs).select("left", "right").union(labels.rows)
            labels = Lookup.of(connected_components(edges))

        sets = self._with_class(self._sets.rows.select("set_id", "digest"), labels)
        sort_key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "text_hash")
        members = self._members.select(
            "doc_id", "text_hash", "size", "digest", sort_key.alias("rank")
        )
        singletons = members.filter(F.col("digest").isNull()).withColumn(
            "first", F.col("rank")
        )
        matchable = join_lookup(members, sets.select("digest", "class"), ["digest"])
        representatives = matchable.groupBy("class").agg(F.min("rank").alias("first"))
        matchable = join_lookup(matchable, representatives, ["class"]).drop("class")
        return singletons.unionByName(matchable).select(
            "doc_id",
            "text_hash",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            (F.col("first") == F.col("rank")).alias("is_first"),
        )

    def copies(self) -> DataFrame:
        """Map each row's ``doc_id`` to ``representative_id``, the minimum ID with an identical set."""
        min_ids = self._sets.selected("digest", "least_id")
        members = min_ids.join(
            self._members.select("doc_id", "digest"), ["digest"], "left"
        )
        return members.select(
            "doc_id", F.coalesce("least_id", "doc_id").alias("representative_id")
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets.

        The columns are ``left_id``, ``right_id``, ``overlap`` and ``union``, using the
        representative IDs from ``copies``. Unlike ``classes``, the output grows quadratically with
        the size of a near-duplicate cluster.
        """
        singleton_postings = self._postings.withColumn("class", F.col("set_id"))
        pairs = written(
            self._filtered(self._candidates_across_classes(singleton_postings))
        )
        return self._verified(pairs).drop("left", "right")

    @staticmethod
    def _with_class(df: DataFrame, labels: Lookup) -> DataFrame:
        labelled = labels.named("set_id", "class").join(df, ["set_id"], "left")
        return labelled.withColumn("class", F.coalesce("class", "set_id"))

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (self._over + self._under) >= (size + other_size) * self._over

    def _filtered(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct set pairs that pass the length, positional and suffix filters."""
        left, right = F.col("one"), F.col("other")
        sizes = left["size"], right["size"]
        length_filter = F.least(*sizes) * self._under >= F.greatest(*sizes) * self._over
        position_filter = self._suffices(F.least(left["rest"], right["rest"]), *sizes)
        max_bin_overlaps = (F.least(left[name], right[name]) for name in _SUFFIX_BINS)
        suffix_filter = self._suffices(
            reduce(add, max_bin_overlaps, F.lit(1).cast("long")), *sizes
        )
        ids = left["set_id"], right["set_id"]
        filtered = candidates.filter(length_filter & position_filter & suffix_filter)
        return (
            filtered.select(F.least(*ids), F.greatest(*ids))
            .toDF("left", "right")
            .distinct()
        )

    def _central_candidates(self) -> DataFrame:
        """Pair each posting with its token's pivot: the posting preceded by the fewest rarer tokens."""
        probes = self._postings.select("token", F.struct(*_POSTING_SCHEMA).alias("one"))
        sort_key = F.struct(F.col("one.size") - F.col("one.rest"), "one.set_id")
        pivots = probes.groupBy("token").agg(F.min_by("one", sort_key).alias("other"))
        pairs = join_salted(probes, pivots, ["token"], self._parts, F.col("one.set_id"))
        return pairs.filter(F.col("one.set_id") != F.col("other.set_id"))

    def _candidates_across_classes(self, postings: DataFrame) -> DataFrame:
        """Pair postings that share a token across components, with the smaller set as ``other``.

        Each posting is first joined to one summary row per component, then to the members of only
        those components it could match. Postings in the same component are never paired.
        """
        posting = F.struct(*_POSTING_SCHEMA)
        size, remaining = F.col("size"), F.col("rest")
        # The smaller set of a pair needs more of its tokens matched, so its prefix is shorter.
        indexed = postings.filter(self._suffices(remaining, size, size))
        indexed = indexed.withColumn("part", F.pmod(F.xxhash64("set_id"), self._parts))
        summaries = indexed.groupBy("token", "class").agg(
            F.min(size).alias("least_size"),
            F.max(remaining * (self._over + self._under) - size * self._over).alias(
                "most_slack"
            ),
            F.collect_set("part").alias("parts"),
        )
        probes = postings.select(
            "token", F.col("class").alias("own_class"), posting.alias("one")
        )
        candidates = join_salted(
            probes, summaries, ["token"], self._parts, F.col("one.set_id")
        ).filter(
            (F.col("own_class") != F.col("class"))
            & (F.col("least_size") <= F.col("one.size"))
            & (F.col("most_slack") >= F.col("one.size") * self._over)
            & self._suffices(F.col("one.rest"), F.col("one.size"), F.col("least_size"))
        )
        join_keys = ["token", "class", "part"]
        pairs = candidates.select(
            "token", "class", "one", F.explode("parts").alias("part")
        ).join(indexed.select(*join_keys, posting.alias("other")), join_keys)
        larger, smaller = (
            F.struct(f"{side}.size", f"{side}.set_id") for side in ("one", "other")
        )
        return pairs.filter(smaller < larger)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the materialised candidate pairs whose exact similarity meets the threshold."""
        sets = self._sets.selected("set_id", "least_id", "size", "tokens")
        joined = pairs
        for side in pairs.columns:
            side_sets = sets.named(side, f"{side}_id", f"{side}_size", f"{side}_tokens")
            joined = join_skew_aware(
                joined, side_sets, [side], F.struct(*pairs.columns), sample=pairs
            )
        overlap = F.size(F.array_intersect("left_tokens", "right_tokens")).cast("long")
        sizes = F.col("left_size"), F.col("right_size")
        return (
            evaluate_once(joined, "overlap", overlap)
            .filter(self._suffices(F.col("overlap"), *sizes))
            .withColumn("union", add(*sizes) - F.col("overlap"))
            .select("left", "right", "left_id", "right_id", "overlap", "union")
        )


def remove_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: Fraction = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the lowest ID in each ``JaccardJoin`` component, with columns unchanged.

    Rows with the same ID and text are deduplicated to one row. Texts with no words match nothing,
    so each of their IDs is retained.
    """
    components = JaccardJoin(docs, width, threshold).classes()
    duplicate_keys = broadcast_if_small(
        components.groupBy(F.struct("doc_id", "text_hash").alias("key"), "is_first")
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    unique_docs = keyed_docs.join(duplicate_keys, "key", "anti")
    deduplicated_docs = (
        keyed_docs.join(
            broadcast_if_small(duplicate_keys.filter("is_first")), "key", "semi"
        )
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return unique_docs.union(deduplicated_docs).select("row.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component, using three-word shingles and a Jaccard threshold of 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    components = JaccardJoin(docs, width=3, threshold=Fraction(9, 10)).classes()
    return components.select("doc_id", "n_shingles", "component_id")
