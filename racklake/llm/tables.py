"""Corpus table schemas and readers, and sampling of labelled training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.schemas import Schema, to_ddl
from racklake.sources.tables import table_path

CORPUS_TABLES: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

FOLDS = 4
HELD_OUT_FOLD = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(CORPUS_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Sample one labelled document per ID, for at most ``max_ids`` IDs.

    The result has ``text``, ``label`` and a pseudorandom hash, ``draw``. The IDs with the lowest
    hashes are selected, so the sample is independent of row order. Labels other than 0 and 1 are
    dropped, and conflicting labels resolve to 1. For an ID with several texts, the maximum is used;
    only those texts are shuffled, after map-side aggregation to one per ID.
    """
    sampled_df = (
        labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    counts_df = (
        texts_df.join(F.broadcast(sampled_df), "doc_id")
        .groupBy(*sampled_df.columns)
        .count()
    )
    unique_df, duplicates_df = (
        texts_df.join(F.broadcast(counts_df.filter(condition).drop("count")), "doc_id")
        for condition in (F.col("count") == 1, F.col("count") > 1)
    )
    examples_df = unique_df.unionByName(
        duplicates_df.groupBy(*sampled_df.columns).agg(F.max("text").alias("text"))
    )
    return examples_df.select(
        "text", "label", F.xxhash64("text", "doc_id").alias("draw")
    )
