"""PII detection in text, using only built-in DataFrame functions.

Addresses, numbers and secrets are matched by regex, and card numbers and IBANs must also pass checksum
validation. A name is a sequence of capitalised words after a title or a common given name. Once a name
is detected in a document, every occurrence of any of its words in that document counts as a mention.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    str_to_map,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from quayside.llm.person_names import GIVEN_NAMES, TITLES
from quayside.llm.tables import let

# Caseless letters may be adjacent to an entity, since their scripts often have no spaces.
_ALNUM = r"\p{Ll}\p{Lu}\d"
_START = rf"(?<![{_ALNUM}])"
_END = rf"(?![{_ALNUM}])"
# Avoid matching part of a longer dotted or hyphenated number.
_NUMBER_START = r"(?=[\d(+])(?<!\d[.-])"
_NUMBER_END = r"(?![.-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9a-fA-F]{1,4}"
_SECRET_NAME = r"(?i:(?:access|api|auth|client|private|secret)[_-]?(?:key|secret|token)|passw(?:or)?d|secret|token)"

# (entity kind, prefix pattern, value pattern). The prefix is context and is never replaced. The first match wins.
_ENTITY_PATTERNS = (
    (
        "email",
        "",
        rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,63}}+@(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}[\p{{Ll}}\p{{Lu}}]{{2,24}}",
    ),
    (
        "secret",
        rf"""{_SECRET_NAME}["']? {{0,3}}[=:] {{0,3}}["']?|Bearer """,
        r"(?=[\w+/.-]{0,64}\d)[\w+/.-]{7,}\w",
    ),
    ("secret", "AKIA|ASIA", "[A-Z0-9]{16}"),
    (
        "secret",
        "gh[opsu]_|sk-|[rs]k_(?:live|test)_|xox[abp]-|AIza",
        r"(?=[\w-]{0,64}\d)[\w-]{19,}\w",
    ),
    ("iban", "", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    (
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|[23fF]\p{{XDigit}}{{3}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}",
    ),
    ("ipv4", _NUMBER_START, rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    (
        "card",
        _NUMBER_START,
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})" + _NUMBER_END,
    ),
    ("ssn", _NUMBER_START, r"\d{3}-\d{2}-\d{4}" + _NUMBER_END),
    ("phone", r"\+1[ .-]?", r"(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"),
    (
        "phone",
        rf"{_NUMBER_START}(?:1-)?",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}" + _NUMBER_END,
    ),
    (
        "phone",
        r"\+(?:7|[2-689]\d(?:\d(?=[ .-]))?)[ .-]?(?:\(0\) ?)?",
        r"\(?\d(?:\)?[ .-]?\d){6,11}" + _NUMBER_END,
    ),
)

# Entity kinds in which spaces and hyphens are only formatting.
GROUPED_KINDS = ("iban", "card", "ssn", "phone")


def _any_of(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


_NAME_WORD = r"(?:O')?\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?"
_GIVEN_NAME_TO_KIND = {
    name: kind for (_, kind), names in GIVEN_NAMES.items() for name in names
}
_TITLE_TO_KIND = {title: kind for kind, titles in TITLES.items() for title in titles}
_TITLE = rf"{_any_of(_TITLE_TO_KIND)}\.? "
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.?[ -](?:\p{{Lu}})){_START}"
    rf"(?:(?:{_TITLE}){{1,3}}+|{_any_of(_GIVEN_NAME_TO_KIND)}[ -](?:\p{{Lu}}\. )?)"
    rf"{_NAME_WORD}(?:[ -](?!{_TITLE}){_NAME_WORD}){{0,2}}{_END}"
)


def mention_pattern(with_names: Column) -> Column:
    """Return the regex for candidate mentions. Where `with_names` is true, it also matches any capitalised word."""
    patterns = [f"(?:{prefix})(?:{pattern})" for _, prefix, pattern in _ENTITY_PATTERNS]
    return when(with_names, _START + _any_of([*patterns, _NAME_WORD]) + _END).otherwise(
        _START + _any_of(patterns) + _END
    )


def may_contain_entities(text: Column) -> Column:
    """Return false only if `text` has no entities. This prefilter is several times cheaper than full detection."""
    return coalesce(
        text.rlike(r"[\d@:]") | text.rlike("A[KS]IA") | text.rlike(_PERSON), lit(False)
    )


def look_up(mapping: Mapping[str, str], key: Column) -> Column:
    """Return `mapping[key]`, or null if missing. Keys and values must not contain commas or colons."""
    return try_element_at(
        str_to_map(lit(",".join(map(":".join, mapping.items())))), key
    )


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum, which is 0 for a valid card number."""

    def digit_value(digit: Column, index_from_right: Column) -> Column:
        return (
            when(index_from_right % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), digit_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(
        split(concat(substr(iban, lit(5)), left(iban, lit(4))), ""),
        lit(0),
        update_remainder,
    )


def _split_name_words(person: Column) -> Column:
    """Split a name into (`word`, `kind`) structs. Everything after the last space is treated as the surname."""
    words = F.filter(
        regexp_extract_all(person, lit(_NAME_WORD), 0),
        lambda word: ~word.isin(*_TITLE_TO_KIND),
    )
    first_word = regexp_extract(person, r"^\p{L}+", 0)
    default_kind = look_up(_TITLE_TO_KIND | _GIVEN_NAME_TO_KIND, first_word)

    def with_kind(word: Column) -> Column:
        is_surname = array_contains(split(substring_index(person, " ", -1), "-"), word)
        kind = when(is_surname, "surname").otherwise(
            coalesce(look_up(_GIVEN_NAME_TO_KIND, word), default_kind)
        )
        return struct(word.alias("word"), kind.alias("kind"))

    return transform(words, with_kind)


def _extract_candidates(text: Column) -> Column:
    """Return the distinct matches of `mention_pattern`, with `name_kind` set for words of a detected name."""

    def extract_matches(names: Column) -> Column:
        with_names = size(names) > 0

        def build_candidate(match: Column, words: Column) -> Column:
            kind = get(names, array_position(words, match).cast("int") - 1).kind
            return struct(
                match.alias("match"),
                kind.alias("name_kind"),
                with_names.alias("with_names"),
            )

        matches = array_distinct(
            regexp_extract_all(text, mention_pattern(with_names), 0)
        )
        return let(
            names.word,
            lambda words: transform(
                matches, lambda match: build_candidate(match, words)
            ),
        )

    full_names = array_distinct(regexp_extract_all(text, lit(_PERSON), 0))
    return let(
        array_distinct(flatten(transform(full_names, _split_name_words))),
        extract_matches,
    )


def find_mentions(docs: DataFrame, key: Column) -> DataFrame:
    """Return one row per document (identified by `key`) and distinct surface form of an entity.

    `match` consists of the context prefix `lead` followed by the entity text `written`. An entity is
    identified by `kind` and its normalised `value`: lowercased, with formatting stripped from numbers.
    `with_names` records which variant of `mention_pattern` reproduces the match.
    """
    match = col("match")

    def to_struct(kind: Column, prefix: Column) -> Column:
        return struct(kind.alias("kind"), prefix.alias("lead"))

    def add_case(cases: Column, rule: tuple[str, str, str]) -> Column:
        kind = lit(rule[0])
        full_pattern = f"^({rule[1]})(?:{rule[2]})$"
        return cases.when(
            match.rlike(full_pattern),
            to_struct(kind, regexp_extract(match, full_pattern, 1)),
        )

    parsed = reduce(
        add_case,
        _ENTITY_PATTERNS,
        when(col("name_kind").isNotNull(), to_struct(col("name_kind"), lit(""))),
    )
    kind = col("kind")
    raw_value = substr(match, length("lead") + 1)
    value = col("value")
    stripped_value = when(
        kind.isin(*GROUPED_KINDS), regexp_replace(raw_value, r"\W", "")
    ).otherwise(raw_value)
    is_valid = when(kind == "card", luhn_remainder(value) == 0).when(
        kind == "iban", iban_remainder(value) == 1
    )
    return (
        docs.select(
            key.alias("key"), inline(_extract_candidates(col("text").cast("string")))
        )
        .select("key", "with_names", "match", inline(array(parsed)))
        .withColumns({"written": raw_value, "value": lower(stripped_value)})
        .filter(is_valid.otherwise(kind.isNotNull()))
    )
