"""Format-preserving pseudonymisation of PII using only built-in Spark functions.

Card, bank account, social security and phone numbers, IP addresses, dates and email local parts are
validated and then permuted by a keyed Feistel network. The mapping is consistent across documents
and collision-free, needs no lookup table or shuffle, and can be reversed with the key.
"""

import warnings
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.llm.expressions import let, record, interleave_text
from racklake.llm.personal_formats import FORMATS, PiiFormat
from racklake.llm.tables import read_corpus_table

SECRET_KEY_CONF = "spark.racklake.pseudonym.secret"
FEISTEL_ROUNDS = 10

_DEMO_KEY = "racklake demonstration key"
# A match must not be part of a longer word or number, but the time of an ISO timestamp may follow it.
_BEFORE = "(?<![0-9A-Za-z])"
_AFTER = r"(?:(?![0-9A-Za-z])|(?=T\d\d:))"


def feistel(
    symbols: Column, radices: Column, seed: Column, inverse: bool = False
) -> Column:
    """Apply a Feistel permutation keyed by ``seed`` to a mixed-radix array of symbols.

    The halves are the even and odd indices. Each round shifts one half by SHA-256 hashes of the
    other, modulo each radix, so results are always in range and no cycle walking is needed.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, i: i % 2 != round_index % 2).cast(
            "array<string>"
        )

        def shift_symbol(symbol: Column, i: Column) -> Column:
            digest = F.sha2(
                F.concat_ws(":", seed, F.size(state), round_index, i, other_half), 256
            )
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = F.pmod(symbol - shift if inverse else symbol + shift, radices[i])
            return F.when(i % 2 == round_index % 2, shifted).otherwise(symbol)

        return F.transform(state, shift_symbol)

    rounds = sorted(range(FEISTEL_ROUNDS), reverse=inverse)
    return F.aggregate(F.lit(rounds), symbols.cast("array<long>"), apply_round)


def _replace_match(
    value: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a match's ``kind`` and new ``text``. Invalid matches keep their text, with a null kind."""

    def build_replacement(format_index: Column) -> Column:
        def dispatch(get_expr: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_index == i, get_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        kind = dispatch(lambda fmt: F.lit(fmt.kind))
        seed = F.concat(F.lit(sha256(key.encode()).hexdigest()), kind)
        symbols = dispatch(lambda fmt: fmt.symbols(value))
        radices = dispatch(lambda fmt: fmt.radices(value))
        permuted = let(
            radices,
            lambda bound_radices: feistel(symbols, bound_radices, seed, inverse),
        )
        text = let(
            permuted,
            lambda new_symbols: dispatch(lambda fmt: fmt.spelled(value, new_symbols)),
        )
        return record(kind=kind, text=F.coalesce(text, value))

    matching_indices = (
        F.when(value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), i))
        for i, fmt in enumerate(formats)
    )
    return let(F.coalesce(*matching_indices), build_replacement)


def _replace_pii(key: str, formats: Sequence[PiiFormat], inverse: bool) -> Column:
    if not key:
        raise ValueError("Pseudonyms need a key that is not empty")
    pattern = f"{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in formats)}){_AFTER}"
    text = F.col("text").cast("string")

    def rebuild_text(replaced: Column) -> Column:
        new_text = interleave_text(F.split(text, pattern), replaced["text"])
        return record(text=new_text, kinds=F.array_compact(replaced["kind"]))

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    replacements = F.transform(
        matches, lambda value: _replace_match(value, key, formats, inverse)
    )
    unchanged = record(text=text, kinds=F.array().cast("array<string>"))
    return F.when(text.rlike("[0-9@]"), let(replacements, rebuild_text)).otherwise(
        unchanged
    )


def pseudonymised_text(key: str, formats: Sequence[PiiFormat] = FORMATS) -> Column:
    """Return the ``text`` column with PII replaced. Every format must contain a digit or an @."""
    return _replace_pii(key, formats, inverse=False)["text"]


def restored_text(key: str, formats: Sequence[PiiFormat] = FORMATS) -> Column:
    """Restore a ``text`` column that was pseudonymised with the same key and formats."""
    return _replace_pii(key, formats, inverse=True)["text"]


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` and add ``pii_kinds``, listing the replaced types in order.

    Rows are processed independently and text length is preserved. Null or empty text and values
    that fail validation are left unchanged. A hash of the key appears in the query plan, so treat
    plans and event logs as being as sensitive as the key.
    """
    rewritten = docs.withColumn("text", _replace_pii(key, formats, inverse=False))
    return rewritten.withColumns(
        {"pii_kinds": F.col("text.kinds"), "text": F.col("text.text")}
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Read the key from the session's ``SECRET_KEY_CONF``, or warn and use the public demo key."""
    key = spark.conf.get(SECRET_KEY_CONF, None)
    if key is None:
        warnings.warn(
            f"{SECRET_KEY_CONF} is not set, so anyone can undo the pseudonyms",
            stacklevel=2,
        )
        return _DEMO_KEY
    return key


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text with the count and types of replaced values."""
    docs = pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    n_replaced = F.size("pii_kinds").cast("long").alias("n_replaced")
    return docs.select(
        "doc_id", "text", n_replaced, F.array_join("pii_kinds", ",").alias("kinds")
    )
