"""Tests for replacing PII with surrogates. All names, numbers, addresses and secrets here are synthetic."""

from __future__ import annotations

import ipaddress
import re

import pytest

from quayside.llm import queries
from quayside.llm.person_names import GIVEN_NAMES
from quayside.llm.surrogates import replace_personal_data
from tests.llm.samples import to_multiset, documents, generate_text
from tests.support import get_executed_plan

# Maps a text containing a PII entity to the regex it must match after replacement.
PII_FORMATS = {
    "Ann.Lee42@mail.example.org": r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\d\d@[a-z]{4}\.[a-z]{7}\.org",
    "иван@пример.рф": r"[а-я]{4}@[а-я]{6}\.рф",
    "+1 (640) 555-0953": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}",
    "212.555.0187": r"\d{3}\.\d{3}\.\d{4}",
    "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
    "+33 1 99 00 12 34": r"\+33 \d( \d\d){4}",
    "123-45-6789": r"[1-8]\d\d-\d\d-\d{4}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "378282246310005": r"3\d{14}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "GB82WEST12345698765432": r"GB\d\d[A-Z]{4}\d{14}",
    "203.0.113.25": r"\d{3}\.\d\.\d{3}\.\d\d",
    "2001:db8::8a2e:370:7334": r"[\da-f]{4}:[\da-f]{3}::[\da-f]{4}:\d{3}:\d{4}",
    'MY_TOKEN = "9233A8ECF7C5B09F"': r'MY_TOKEN = "[\dA-F]{16}"',
    "ghp_0made0up0for0the0Test0only": r"ghp_[a-z\d]{17}[A-Z][a-z\d]{8}",
    "Mrs. Zorla Pimm": r"Mrs\. [A-Z][a-z]+a [A-Z][a-z]+",
    "Herr Dr. Zorlan McPimm-Oak": r"Herr Dr\. [A-Z][a-z]+[dot] [A-Z][a-z]+-[A-Z][a-z]+",
    "Mr. Pimm Mrs. Pimm": r"Mr\. (\w+) Mrs\. \1",
    "Ольга Петрова": r"[А-Я][а-я]+ [А-Я][а-я]+(ова|ина|ская)",
    "Иван Петров": r"[А-Я][а-я]+ [А-Я][а-я]+(ов|ин|ский)",
    "Νίκος Παππάς": r"[Α-Ω]\w+ς [Α-Ω]\w+ς",
}
NON_PII_TEXTS = [
    "Order 4111111111111112 shipped on 2024-05-01 at 12:30:45.",
    "Version 1.2.3.4.5, or 300.1.2.3, or 3.4111111111111111.",
    "This work is licensed under the GNU General Public License, version 3.",
    "The token = something, says std::vector @home. Mary had a lamb.",
]


def replaced(spark, texts, key: str = "test key", partitions: int = 3) -> list[str]:
    return [
        row.text
        for row in sorted(
            replace_personal_data(documents(spark, texts, partitions), key).collect()
        )
    ]


def passes_luhn(number: str) -> bool:
    digits = map(int, reversed(re.sub(r"\D", "", number)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


@pytest.fixture(scope="module")
def results(spark) -> dict[str, str]:
    texts = [
        *PII_FORMATS,
        *NON_PII_TEXTS,
        *(f"see {text}%%% or ({text})." for text in PII_FORMATS),
    ]
    return dict(zip(texts, replaced(spark, texts)))


@pytest.mark.parametrize("text", PII_FORMATS)
def test_replaces_entity_and_preserves_format_and_context(results, text):
    assert results[text] != text and re.fullmatch(PII_FORMATS[text], results[text])
    assert (
        results[f"see {text}%%% or ({text})."]
        == f"see {results[text]}%%% or ({results[text]})."
    )


def test_non_pii_text_is_unchanged(results):
    assert [results[text] for text in NON_PII_TEXTS] == NON_PII_TEXTS


def test_surrogates_are_valid_values(results):
    assert passes_luhn(results["4111 1111 1111 1111"]) and passes_luhn(
        results["378282246310005"]
    )
    for account in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"):
        iban = results[account].replace(" ", "")
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert ipaddress.ip_address(results["203.0.113.25"]) and ipaddress.ip_address(
        results["2001:db8::8a2e:370:7334"]
    )
    assert results["Ольга Петрова"].split()[0] in GIVEN_NAMES["Cyrillic", "female_name"]
    assert results["Иван Петров"].split()[0] in GIVEN_NAMES["Cyrillic", "male_name"]


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    texts = [
        "Emma Stone met John Stone . Later Emma left Stone Street",
        "Ms. Stone",
        "Stone walls",
    ]
    texts += ["+1 (640) 555-0953 a@b.example", "640-555-0953 A@B.EXAMPLE"]
    story, titled_name, unrelated, contact, contact_variant = replaced(spark, texts)
    female, surname, _, male, *_ = story.split()
    assert (
        story
        == f"{female} {surname} met {male} {surname} . Later {female} left {surname} Street"
        and surname != "Stone"
    )
    assert (
        female in GIVEN_NAMES["Latin", "female_name"]
        and male in GIVEN_NAMES["Latin", "male_name"]
    )
    assert (titled_name, unrelated) == (f"Ms. {surname}", "Stone walls")
    assert re.sub(r"\W", "", contact)[1:] == re.sub(r"\W", "", contact_variant).lower()


def test_surrogates_avoid_collisions_in_dense_value_space(spark):
    # The input covers over half of the 6,561 IPv4 addresses whose octets are all between 1 and 9.
    addresses = [
        ".".join(str(number)) for number in range(1111, 6000) if "0" not in str(number)
    ]
    surrogates = " ".join(
        replaced(spark, [" ".join(addresses[:2000]), *addresses[2000:]])
    ).split()
    assert len(set(surrogates)) == len(addresses) and not set(surrogates) & set(
        addresses
    )


def test_result_depends_on_key_but_not_partitioning(spark):
    texts = (
        [f"{generate_text(1, 20_000)} hot@example.org"]
        + ["hot@example.org"] * 60
        + list(PII_FORMATS)
    )
    base = replaced(spark, texts)
    rerun = replaced(spark, texts, partitions=7)
    rekeyed = replaced(spark, texts, "other")
    assert (
        base == rerun
        and len(set(base[1:61])) == 1
        and base[0] == f"{generate_text(1, 20_000)} {base[1]}"
    )
    assert not set(base) & set(rekeyed)


def test_preserves_rows_and_schema_for_edge_cases(odd_docs, empty_docs):
    pii_df = odd_docs.selectExpr(
        "concat(text, if(lang = 'en', '', ' me@example.org')) AS text",
        "* EXCEPT (text)",
    )
    result = replace_personal_data(pii_df, "test key", length_column="n_chars")
    assert result.dtypes == pii_df.dtypes
    rows = result.collect()
    restored = (
        (row.doc_id, row.text and re.sub(r"\S+@\S+$", "me@example.org", row.text))
        for row in rows
    )
    assert to_multiset(restored) == to_multiset(pii_df.select("doc_id", "text"))
    assert all(
        "example" not in row.text and row.n_chars == len(row.text)
        for row in rows
        if "@" in (row.text or "")
    )
    assert replace_personal_data(empty_docs, "test key", report=True).isEmpty()


def test_query_replaces_all_pii_and_preserves_other_text(
    spark, sample_dir, sample_docs
):
    pii_regex = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) 555-\d{4}|\d+\.\d+\.\d+\.\d+|\b[\da-fA-F]{40}\b|\b\d{16}\b"
    )
    result = queries.personal_data_surrogates(spark, sample_dir)
    rows = {row.doc_id: row for row in result.collect()}
    for doc in sample_docs.collect():
        pii_values = {
            value
            for value in pii_regex.findall(doc.text)
            if not value.isdigit() or passes_luhn(value)
        }
        assert rows[doc.doc_id].n_entities == len(pii_values)
        assert not any(value in rows[doc.doc_id].text for value in pii_values)
        assert len(rows[doc.doc_id].text) == len(doc.text) and (
            pii_values or rows[doc.doc_id].text == doc.text
        )
    assert "Python" not in get_executed_plan(result)
