"""Helpers for generating synthetic documents and reading the supplied corpus as Python rows."""

import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.crosscheck import load_duckdb_sql
from racklake.llm.tables import CORPUS_TABLES
from racklake.operators.joins import MAX_BROADCAST_BYTES_CONF
from racklake.schemas import arrow_schema
from racklake.sources.tables import literal_table, table_path
from tests.compare import get_physical_plan

NO_BROADCASTS = {
    MAX_BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "block",
    "size",
    "page",
    "label",
    "count",
    "draw",
    "first",
    "odd.name",
)


def random_text(num_words: int, seed: int) -> str:
    """Generate random words, varied enough that no word trigram repeats by chance."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(num_words)
    )


LONG_TEXT = random_text(150_000, 0)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "x"),
    (5, "Ünïcode 😀 ÀB ab \x00 nul joined line İ K"),
    (6, random_text(40, 6)),
    (6, random_text(40, 6)),
    (7, random_text(40, 7)),
    (7, random_text(40, 8)),
    (None, random_text(40, 9)),
    (None, None),
    (-(2**63), random_text(40, 10)),
    (2**63 - 1, random_text(40, 10)),
    (8, LONG_TEXT),
    (9, "z" * 70_000),
]


def documents(spark: SparkSession, rows, id_column: str = "doc_id") -> DataFrame:
    """Create a DataFrame from (id, text) rows, with extra columns that conflict with internal names."""
    df = literal_table(spark, {id_column: "bigint", "text": "string"}, list(rows))
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def labels(spark: SparkSession, label_column: str, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, label) rows."""
    return literal_table(spark, {"doc_id": "bigint", label_column: "int"}, list(rows))


def read_input_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as tuples."""
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are left empty."""
    for name, schema in CORPUS_TABLES.items():
        records = [dict(zip(schema, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, arrow_schema(schema))
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)


def from_sql(data_dir: str, query_name: str) -> duckdb.DuckDBPyRelation:
    """Run the library's reference SQL for the named query in DuckDB."""
    conn = duckdb.connect()
    for table in CORPUS_TABLES:
        conn.read_parquet(table_path(data_dir, table)).create_view(table)
    return conn.sql(load_duckdb_sql(query_name))


def digest(content: str | bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def lowered(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def assert_filtered_rows(filtered_df: DataFrame, expected_rows) -> None:
    """Assert that a filter kept exactly these (id, text) rows and left the other columns unchanged."""
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs or Cartesian products."""
    plan = get_physical_plan(df)
    assert not any(
        operator in plan
        for operator in ("Python", "InPandas", "InArrow", "CartesianProduct")
    )
