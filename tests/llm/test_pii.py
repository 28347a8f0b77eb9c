"""PII pseudonymization tests. All numbers, addresses and keys are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from riskline.llm.pii import pseudonymize, pseudonymize_and_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_physical_plan, collect_records

KEY = "made-up key"
PII_SAMPLES = [
    ("email", "Jané.Doe+7@example.org"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("phone", "+1 (826) 555-0188"),
    ("phone", "826-555-0188"),
    ("phone", "+44 20 7946 0958"),
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "3782 822463 10005"),
    ("ssn", "078-05-1120"),
    ("ipv4", "203.0.113.57"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "02/29/1984"),
]


def replaced(spark, texts, key=KEY, inverse=False) -> list:
    rows_by_id = collect_by_key(
        pseudonymize(documents(spark, texts), key, inverse), "doc_id"
    )
    return [rows_by_id[doc_id]["text"] for doc_id in range(len(texts))]


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(card: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(card)[::-1])
        )
        % 10
        == 0
    )


def layout(value: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in value
    )


@pytest.fixture(scope="module")
def pseudonym(spark) -> dict[str, str]:
    rows_by_id = collect_by_key(
        pseudonymize_and_report(
            documents(spark, [f"({value})." for _, value in PII_SAMPLES]), KEY
        ),
        "doc_id",
    )
    assert [rows_by_id[doc_id]["kinds"] for doc_id in range(len(PII_SAMPLES))] == [
        [kind] for kind, _ in PII_SAMPLES
    ]
    return {
        value: rows_by_id[doc_id]["text"][1:-2]
        for doc_id, (_, value) in enumerate(PII_SAMPLES)
    }


def test_pseudonyms_differ_from_input_and_preserve_format_and_validity(pseudonym):
    for kind, value in PII_SAMPLES:
        replacement = pseudonym[value]
        assert replacement != value and layout(replacement) == layout(value)
        if kind == "card":
            assert passes_luhn(replacement) and replacement[0] == value[0]
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(c, 36))
                        for c in (replacement[4:] + replacement[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    assert IPv4Address(pseudonym["203.0.113.57"])
    assert pseudonym["Jané.Doe+7@example.org"].endswith("@example.org")
    assert pseudonym["+44 20 7946 0958"].startswith("+44 ")


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert pseudonym["4111111111111111"] == extract_digits(
        pseudonym["4111-1111-1111-1111"]
    )
    assert extract_digits(pseudonym["+1 (826) 555-0188"])[1:] == extract_digits(
        pseudonym["826-555-0188"]
    )
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "29.02.1984": "%d.%m.%Y",
        "02/29/1984": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonym[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_pseudonymization_is_reversible_given_the_key(spark):
    rng = random.Random(1)
    texts = [
        ", ".join(value for _, value in PII_SAMPLES),
        f'api_key = "{"0a1B" * 10}"',
        "on May 5, 1990 or 6 June 2001",
    ]
    texts += [
        "at 2020-01-31T10:00",
        "words " * 200_000 + "203.0.113.57",
        "10.0.0.1 " * 2000,
    ]
    texts += [
        str(date(1900, 1, 1) + timedelta(days))
        for days in (0, 73_048, *rng.sample(range(1, 73_048), 200))
    ]
    texts += [f"{area:03}-01-0001" for area in range(600, 900) if area != 666]
    texts += [str(IPv4Address(rng.getrandbits(32))) for _ in range(200)]
    texts += list(
        filter(passes_luhn, (str(rng.randrange(10**15, 10**16)) for _ in range(2000)))
    )

    pseudonymized = replaced(spark, texts)

    assert len(set(pseudonymized)) == len(texts) and not any(
        map(str.__eq__, pseudonymized, texts)
    )
    assert replaced(spark, pseudonymized, inverse=True) == texts
    assert not any(
        map(str.__eq__, replaced(spark, texts, "another made-up key"), pseudonymized)
    )


def test_iban_match_ends_at_country_specific_length(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ]
    suffixes = ["", " 100 EUR", " 2024", " SEPA"]

    pseudonymized = replaced(
        spark, [iban + suffix for suffix in suffixes for iban in ibans]
    )

    iban_pseudonyms = pseudonymized[: len(ibans)]
    assert not any(map(str.__eq__, iban_pseudonyms, ibans))
    assert pseudonymized == [
        pseudonym + suffix for suffix in suffixes for pseudonym in iban_pseudonyms
    ]


def test_unambiguous_day_first_dates_remain_unambiguous(spark):
    dates = [date(1900, 1, 13) + timedelta(days) for days in range(0, 73_037, 76)]
    dates += [date(year, 2, 29) for year in range(1904, 2100, 4)]
    texts = sorted({f"{value:%d/%m/%Y}" for value in dates if value.day > 12})

    pseudonymized = replaced(spark, texts)

    assert all(
        datetime.strptime(replacement, "%d/%m/%Y").day > 12
        for replacement in pseudonymized
    )
    assert sum(map(str.__eq__, pseudonymized, texts)) < len(texts) / 100
    assert replaced(spark, pseudonymized, inverse=True) == texts


def test_invalid_values_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "4111111111111112",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "666-12-3456",
        "CC BY 4.0",
    ]
    texts += [
        "GB83 WEST 1234 5698 7654 32",
        "commit " + "ab12" * 10,
        "x4111111111111111",
        "a@b",
    ]
    texts += ["31/04/1990", "29/02/1900", "13/13/2000", "9" * 5000, "@" * 5000]
    assert replaced(spark, texts) == texts


def test_preserves_rows_and_columns_and_plan_has_no_shuffle_or_python_udf(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, "10.0.0.1")] * 2), "result", "kinds"
    )

    pseudonymized_df = pseudonymize(docs, KEY)

    first, second = collect_records(pseudonymized_df)
    assert first == second and first | {"text": "10.0.0.1"} == collect_records(docs)[0]
    assert not re.search("Python|Exchange", get_physical_plan(pseudonymized_df))
    assert collect_records(pseudonymize_and_report(documents(spark, []), KEY)) == []
