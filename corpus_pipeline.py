"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes all rows of ``docs``; ``sf_dir`` is the
data directory containing the labels and the benchmark. Every stage except the last preserves the
columns of ``docs``, including extra ones. Null text is treated as empty but remains null, and empty
input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from racklake.llm.bpe import Vocabulary, encode_with_round_trip
from racklake.llm.decontamination import remove_contaminated
from racklake.llm.jaccard_join import remove_near_duplicates
from racklake.llm.personal_formats import CAUTIOUS_FORMATS
from racklake.llm.pseudonyms import pseudonymised_text, get_pseudonym_key
from racklake.llm.tables import read_corpus_table
from racklake.llm.toxicity import toxicity_model, without_toxic
from racklake.session import build_session
from racklake.sources.workspace import new_scratch_path, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return without_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Identical rows are deduplicated to one copy. Texts with no words are not clustered.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in each text, including card numbers with an incorrect digit.

    Text length is preserved, so ``n_chars`` remains valid.
    """
    return docs.withColumn(
        "text", pseudonymised_text(get_pseudonym_key(spark), CAUTIOUS_FORMATS)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips``."""
    tokens_df = encode_with_round_trip(docs, Vocabulary.load())
    return tokens_df.select("doc_id", "token_ids", "n_tokens", "round_trips")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", replace_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn the documents of a data folder into training tokens."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a new folder for the tokens, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
