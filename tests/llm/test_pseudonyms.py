"""Pseudonyms preserve format, validity and linkage, and are reversible. All data is synthetic."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from racklake.llm import pseudonyms
from racklake.llm.personal_formats import CAUTIOUS_FORMATS
from racklake.session import session_settings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    assert_no_python_udfs,
    documents,
    read_input_rows,
)

KEY = "made up for the test"


def passes_luhn(value):
    digits = [int(digit) for digit in re.findall(r"\d", value)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(value):
    normalized = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
        == 1
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-zß-ÿ]", "a", re.sub(r"\d", "9", text)))


def generate_pii_cases():
    """Yield (PII kind, value, validator) tuples. Each pseudonym must pass its validator."""
    rng = random.Random(1)

    def fill_template(template, is_valid=bool):
        while True:
            value = re.sub("#", lambda _: str(rng.randrange(10)), template)
            if is_valid(value):
                return value, is_valid

    for _ in range(25):
        for template in ("4" + "#" * 15, "5### #### #### ####", "37##-######-#####"):
            yield "card", *fill_template(template, passes_luhn)
        yield "card", *fill_template("222# #### #### ####", passes_luhn)
        yield "iban", *fill_template("MT5# TEST #### #### #### TEST #### ##S", is_iban)
        for template in ("(###) 555 ####", "+44 (0)20 7946 0###", "+49 (30) #######"):
            yield "phone", *fill_template(template)
        for template in ("2001:db8:#a##:0:0:8a#e:###:7##4", "2001:DB8::F#:###"):
            yield "ip", *fill_template(template, ipaddress.ip_address)
        for template in ("DE4#" + "#" * 18, "GB3# TEST #### #### #### ##"):
            yield "iban", *fill_template(template, is_iban)
        for template in ("+1 (###) 555-####", "###-###-####", "+49 30 #######"):
            yield "phone", *fill_template(template)
        yield "ssn", *fill_template(
            "###-##-####", re.compile("(?!000|666|9)...-(?!00)..-(?!0000)").match
        )
        yield "email", *fill_template(
            "Zoë.van_der+##@example.com", re.compile(".+@example.com").match
        )
        yield "ip", str(ipaddress.ip_address(rng.getrandbits(32))), ipaddress.ip_address
        day = date(1900, 1, 1) + timedelta(rng.randrange(73_049))
        for fmt in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"):
            yield "date", day.strftime(fmt), lambda text, fmt=fmt: datetime.strptime(
                text, fmt
            )


def replaced(spark, texts, key=KEY):
    return pseudonyms.pseudonymise(documents(spark, enumerate(texts)), key).collect()


def test_pseudonyms_are_valid_format_preserving_and_reversible(spark):
    kinds, values, validators = zip(*generate_pii_cases())
    texts = [f"see {value}." for value in values]
    rows = replaced(spark, texts)
    for row, kind, text, is_valid in zip(rows, kinds, texts, validators):
        assert (row.pii_kinds, shape(row.text)) == ([kind], shape(text))
        assert row.text != text and is_valid(row.text[4:-1])
    pseudonymised_df = documents(spark, (row[:2] for row in rows))
    assert_same_rows(pseudonymised_df.select(pseudonyms.restored_text(KEY)), zip(texts))


@pytest.mark.parametrize("radices", [[7], [17, 43], [10, 3, 26]])
def test_feistel_network_permutes_entire_domain(spark, radices):
    domain = [list(symbols) for symbols in product(*map(range, radices))]
    feistel_col = pseudonyms.feistel(F.col("symbols"), F.lit(radices), F.lit("seed"))
    rows = (
        spark.createDataFrame(zip(domain), "symbols array<long>")
        .select(feistel_col)
        .collect()
    )
    outputs = [row[0] for row in rows]
    assert sorted(outputs) == domain and (outputs != domain or len(radices) == 1)


def test_pseudonyms_match_across_documents_and_formats_but_differ_by_key(spark):
    texts = [
        "4111111111111111, +1 (202) 555-0143, ann@example.com, 2024-02-29T10:00",
        "4111-1111-1111-1111, 202.555.0143, ANN@EXAMPLE.COM, 29.02.2024",
    ]
    first, second = (row.text.split(", ") for row in replaced(spark, texts))
    assert first[0] == second[0].replace("-", "")
    assert re.findall(r"\d", first[1]) == ["1", *re.findall(r"\d", second[1])]
    assert first[2].upper() == second[2]
    assert datetime.fromisoformat(first[3]) == datetime.strptime(
        f"{second[3]} 10", "%d.%m.%Y %H"
    )
    assert not set(first) & set(
        replaced(spark, texts, "another key")[0].text.split(", ")
    )


def test_invalid_values_are_unchanged(spark):
    texts = [
        "4111111111111112 41111111111111111111111 x4111111111111111 DE00123456780000000000",
        "2023-02-29 31.04.2020 13/13/2020 1899-12-31 666-12-3456 123-00-4567",
        "31/04/2020 29/02/1900 29/02/2023 13/01/2100 2000:13:55:36 2001:1:2:3:4::5:6:7",
        "256.1.1.1 01.2.3.4 version 1.2.3.4.5 and 2.0, 1767225600000 ms, a@b, 1 + 2 = 3",
    ]
    assert [(row.text, row.pii_kinds) for row in replaced(spark, texts)] == [
        (t, []) for t in texts
    ]


def test_adjacent_number_does_not_prevent_pii_detection(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    texts = [card, iban, f"until 12/2024 {card}", f"{iban} 2024", f"{iban} 150 EUR"]
    new_card, new_iban, *with_numbers = (row.text for row in replaced(spark, texts))
    assert new_card != card and new_iban != iban
    assert with_numbers == [
        f"until 12/2024 {new_card}",
        f"{new_iban} 2024",
        f"{new_iban} 150 EUR",
    ]


def test_unambiguous_day_first_dates_remain_unambiguous(spark):
    days = [
        date(year, 1, 1) + timedelta(n)
        for year in (1900, 2024, 2099)
        for n in range(365)
    ]
    texts = [f"{day:%d/%m/%Y}" for day in days if day.day > 12]
    rows = replaced(spark, texts)
    assert all(datetime.strptime(row.text, "%d/%m/%Y").day > 12 for row in rows)
    assert all(
        row.pii_kinds == ["date"] and row.text != text for row, text in zip(rows, texts)
    )
    pseudonymised_df = documents(spark, (row[:2] for row in rows))
    assert_same_rows(pseudonymised_df.select(pseudonyms.restored_text(KEY)), zip(texts))


def test_cautious_formats_pseudonymise_mistyped_cards_and_keep_them_invalid(spark):
    prefixes = ("411111111111111", "5500 0000 0000 000")
    cards = [
        f"{prefix}{check_digit}" for prefix in prefixes for check_digit in range(10)
    ]
    non_cards = ["5600000000000001", "1767225600000000", "411111111111112"]
    docs = documents(spark, enumerate(cards + non_cards))
    rows = pseudonyms.pseudonymise(docs, KEY, CAUTIOUS_FORMATS).collect()
    for row, card in zip(rows, cards):
        assert row.pii_kinds == ["card" if passes_luhn(card) else "mistyped_card"]
        assert row.text != card and shape(row.text) == shape(card)
        assert passes_luhn(row.text) == passes_luhn(card)
    assert [row.text for row in rows[len(cards) :]] == non_cards
    pseudonymised_df = documents(spark, (row[:2] for row in rows))
    restored_df = pseudonymised_df.select(
        pseudonyms.restored_text(KEY, CAUTIOUS_FORMATS)
    )
    assert_same_rows(restored_df, zip(cards + non_cards))


def test_edge_case_rows_are_unchanged_and_long_text_is_fully_scanned(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("pii_kinds", F.lit("old"))
    assert_filtered_rows(
        pseudonyms.pseudonymise(docs, KEY).drop("pii_kinds"), EDGE_CASE_ROWS
    )
    (row,) = replaced(spark, [LONG_TEXT + " 192.0.2.17" * 2_000])
    assert row.pii_kinds == ["ip"] * 2_000 and "192.0.2.17" not in row.text
    assert replaced(spark, []) == []


def test_query_uses_session_key_and_is_lossless(spark, data_dirs):
    with session_settings(spark, {pseudonyms.SECRET_KEY_CONF: KEY}):
        result_df = pseudonyms.pseudonymised_documents(spark, data_dirs["sf0.01"])
    assert_no_python_udfs(result_df)
    originals = read_input_rows(data_dirs["sf0.01"], "documents", "doc_id", "text")
    rows = result_df.collect()
    pii_pattern = re.compile(r"\b\d{16}\b|[^\s]+@|\d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    input_matches = {
        value for _, text in originals for value in pii_pattern.findall(text)
    }
    unchanged = input_matches & {
        value for row in rows for value in pii_pattern.findall(row.text)
    }
    non_cards = {
        value for value in input_matches if value.isdigit() and not passes_luhn(value)
    }
    assert unchanged == non_cards != input_matches
    pseudonymised_df = documents(spark, (row[:2] for row in rows))
    assert_same_rows(
        pseudonymised_df.select("doc_id", pseudonyms.restored_text(KEY)), originals
    )


def test_missing_key_warns_and_empty_key_raises(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        pseudonyms.get_pseudonym_key(spark)
    with pytest.raises(ValueError):
        pseudonyms.pseudonymised_text("")
