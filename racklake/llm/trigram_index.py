"""A trigram inverted index, queried with Boolean queries derived from regex patterns (Cox, 2012).

Each trigram's postings are stored as bitmaps, one per *page* of 64 consecutive document ids, so Spark
can compute intersections and unions with bitwise operators. ASCII letters are lowercased before
indexing, so the same index supports patterns in either case.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racklake.llm.arrays import to_list_array, segment_ids_to_offsets, run_start_mask
from racklake.llm.texts import Texts, apply_text_udf
from racklake.operators.columns import evaluate_once

# Limit on the size of the cross product when concatenating the exact-match sets of subpatterns.
_MAX_SPELLINGS = 32
_MAX_CLASS_SIZE = 8
_NUM_TRIGRAMS = 1 << 24


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and nested queries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset

    @property
    def trigrams(self) -> set[int]:
        """All trigrams referenced by this query and its subqueries."""
        trigram_sets = (
            term.trigrams if isinstance(term, TrigramQuery) else {term}
            for term in self.terms
        )
        return set().union(*trigram_sets)

    def over(self, bitmaps: Column) -> Column:
        """Evaluate the query against a page's trigram-to-bitmap map and return the candidate bitmap."""
        postings = [
            (
                term.over(bitmaps)
                if isinstance(term, TrigramQuery)
                else F.coalesce(F.try_element_at(bitmaps, F.lit(term)), F.lit(0))
            )
            for term in self.terms
        ]
        if self.needs_all:
            return reduce(
                lambda acc, bitmap: acc.bitwiseAND(bitmap), postings, F.lit(-1)
            )
        return reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), postings, F.lit(0))


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(terms: Iterable[TrigramQuery | int]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def encode_trigram(trigram: str) -> int:
    """Encode three ASCII characters as the integer key stored in the index."""
    return int.from_bytes(trigram.lower().encode(), "little")


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    minimal_strings = (
        text for text in known if not any(other in text for other in known - {text})
    )
    return _any_of(
        _all_of(encode_trigram(text[i : i + 3]) for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _analyse_regex_node(opcode: object, operand: object) -> set[str] | TrigramQuery:
    """Return a regex node's exact-match set, falling back to a query that all its matches satisfy."""
    if opcode is syntax.LITERAL and operand < 128:
        return {chr(operand).lower()}
    if opcode is syntax.RANGE and operand[1] < min(128, operand[0] + _MAX_CLASS_SIZE):
        return {
            chr(code_point).lower() for code_point in range(operand[0], operand[1] + 1)
        }
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN and not operand[1] & re.UNICODE:
        return _analyse_regex_sequence(operand[3])
    if opcode in (syntax.IN, syntax.BRANCH):
        branches = (
            [[member] for member in operand] if opcode is syntax.IN else operand[1]
        )
        alternatives = [_analyse_regex_sequence(branch) for branch in branches]
        if all(isinstance(alternative, set) for alternative in alternatives):
            return set().union(*alternatives)
        return _any_of(map(_as_query, alternatives))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = operand
        match_info = _analyse_regex_sequence(list(body) * min(max(min_repeats, 1), 3))
        if min_repeats:
            return (
                match_info if min_repeats == max_repeats <= 3 else _as_query(match_info)
            )
        if max_repeats == 1 and isinstance(match_info, set):
            return match_info | {""}
    return MATCH_ALL


def _analyse_regex_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    exact_matches, required = {""}, []
    for match_info in (_analyse_regex_node(*node) for node in nodes):
        if isinstance(match_info, TrigramQuery):
            required += [exact_matches, match_info]
            exact_matches = {""}
        elif len(exact_matches) * len(match_info) > _MAX_SPELLINGS:
            required.append(exact_matches)
            exact_matches = match_info
        else:
            exact_matches = {
                prefix + suffix for prefix in exact_matches for suffix in match_info
            }
    return (
        _all_of(map(_as_query, [*required, exact_matches]))
        if required
        else exact_matches
    )


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query satisfied by every text that contains a match of ``pattern``.

    The pattern is parsed with ``re.ASCII``. Returns ``MATCH_ALL`` if it has no required trigrams.
    """
    return _as_query(_analyse_regex_sequence(regex_parser.parse(pattern, re.ASCII)))


def _index_position() -> Column:
    """Return ``doc_id`` as a long, or 0 if null. Colliding ids share a bit, which only adds false positives."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))


def index_page() -> Column:
    """Return the index page that contains ``doc_id``."""
    return F.shiftright(_index_position(), 6)


def index_bit() -> Column:
    """Return the single-bit mask for ``doc_id`` within its page."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), _index_position().bitwiseAND(63).cast("int")
    )


def build_index(docs: DataFrame, only: Collection[int] | None = None) -> DataFrame:
    """Build the postings (``trigram``, ``page``, ``bitmap``), optionally limited to the trigrams in ``only``.

    A full index, stored sorted by trigram, can be reused for any set of patterns.
    """
    selected_codes = None if only is None else np.array(sorted(only), np.int64)

    def extract_trigrams(texts: Texts) -> pa.Array:
        codes = texts.lowered().lanes[:-1].astype(np.int32) & (_NUM_TRIGRAMS - 1)
        if selected_codes is None:
            positions = np.arange(texts.size)
        else:
            is_selected = np.zeros(_NUM_TRIGRAMS, bool)
            is_selected[selected_codes] = True
            positions = np.flatnonzero(is_selected.take(codes))
        row_ids = texts.owners(positions)
        keys = np.sort(
            (row_ids * _NUM_TRIGRAMS + codes[positions])[
                positions + 3 <= texts.bounds[row_ids + 1]
            ]
        )
        row_ids, codes = np.divmod(keys[run_start_mask(keys)], _NUM_TRIGRAMS)
        return to_list_array(
            codes.astype(np.int32), segment_ids_to_offsets(row_ids, len(texts))
        )

    doc_trigrams = docs.select(
        "doc_id", apply_text_udf(extract_trigrams, "array<int>").alias("trigrams")
    )
    return (
        doc_trigrams.select("doc_id", F.explode_outer("trigrams").alias("trigram"))
        .filter(F.col("trigram").isNotNull())
        .groupBy("trigram", index_page().alias("page"))
        .agg(F.bit_or(index_bit()).alias("bitmap"))
    )


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each ``page`` that has a candidate, with a ``candidates`` array of one bitmap per query.

    ``MATCH_ALL`` cannot be evaluated from the index, so it gets an empty bitmap.
    """
    query_trigrams = sorted(set().union(*(query.trigrams for query in queries)))
    empty_bitmap = F.lit(0).cast("long")
    candidate_bitmaps = [
        empty_bitmap if query == MATCH_ALL else query.over(F.col("bitmaps"))
        for query in queries
    ]
    pages = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("page")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias(
                "bitmaps"
            )
        )
    )
    pages = evaluate_once(
        pages, "candidates", F.array(*candidate_bitmaps).cast("array<long>")
    )
    return pages.filter(F.exists("candidates", lambda bitmap: bitmap != 0)).drop(
        "bitmaps"
    )
