"""Test that the indexed secret scan matches a full scan. All credentials are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from racklake.llm.trigram_index import (
    TrigramQuery,
    build_index,
    search_index,
    encode_trigram,
    trigram_query,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, digest, documents

# Fake credentials for testing only.
TEXTS_WITH_SECRETS = [
    'é😀 PassWord\' :  "hunter22" and API_KEY=abc.def, apikey = short',
    f"token={'0123456789abcdef' * 2} secret: AKIA{'X7' * 8}",
    f"AKIA{'X' * 15} AKIAAKIA{'Y' * 12} {'f' * 23} {'e' * 24}",
    "token=token: swallowed, ſecret=unicode, toKen=kelvin",
    f"ghp_{'a1Z' * 12} xoxb-0000000000-test AIza{'x' * 35} sk_live_{'Q' * 16}",
    "https://user:made-up@example.com Authorization: Bearer made.up.for.the.test",
    f"-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n- eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}",
    f"{LONG_TEXT} passwd=at-the-end",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(TEXTS_WITH_SECRETS, start=60),
    (None, TEXTS_WITH_SECRETS[0]),
    (-65, TEXTS_WITH_SECRETS[1]),
    (6, TEXTS_WITH_SECRETS[1]),
]


def base_secrets(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    searches = [
        (
            "assign",
            re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE),
            2,
            6,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 20),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, matches, group, min_length in searches
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_candidates_contain_all_required_trigrams(spark):
    texts = ["a SECRET", "sec ret", "toke oken", "tok", "en", None]
    index = build_index(documents(spark, [*enumerate(texts), (64, "nothing")]))
    candidates_df = search_index(
        index, [trigram_query("(?i)secret|token"), trigram_query("to?k")]
    )
    assert_same_rows(candidates_df, [(0, [0b101, 0])])


def matches_trigram_query(query, trigrams):
    if not isinstance(query, TrigramQuery):
        return query in trigrams
    term_matches = (matches_trigram_query(term, trigrams) for term in query.terms)
    return all(term_matches) if query.needs_all else any(term_matches)


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "é", ".", "[ab]", "[^a]", "[a-c]", r"\d", ""]
    ),
    lambda subpattern: (
        st.lists(subpattern, min_size=2, max_size=4).map("".join)
        | st.builds("(?:{}|{})".format, subpattern, subpattern)
        | st.builds(
            "({}){}".format,
            subpattern,
            st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"]),
        )
        | subpattern.map("(?i:{})".format)
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    trigrams = {encode_trigram(text[i : i + 3]) for i in range(len(text) - 2)}
    assert matches_trigram_query(trigram_query(pattern), trigrams)
