"""Pseudonymize PII with synthetic values of the same kind, using only built-in DataFrame functions.

Each surrogate is derived from a secret key and the entity, so an entity maps to the same surrogate
across the corpus regardless of formatting. Surrogates for numbers preserve the format and have a
valid checksum. Surrogates for names preserve gender and script.

Candidates are checked against each other and against all real entities, and are regenerated on
collision. Two entities therefore never share a surrogate, and no surrogate is a real value. The only
exception to the latter is common given names, which are permuted among themselves.

Texts that cannot contain an entity skip both entity extraction and the shuffle.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    map_from_entries,
    nvl2,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.entities import (
    GROUPED_KINDS,
    find_mentions,
    iban_remainder,
    look_up,
    luhn_remainder,
    may_contain_entities,
    mention_pattern,
)
from quayside.llm.person_names import (
    NAME_SUFFIXES,
    FEMALE_SURNAME_ENDING,
    GIVEN_NAMES,
    PHONEMES,
)
from quayside.llm.tables import hold, hold_and_measure, let, row_key, unique_column_name
from quayside.operators.keyed import join_salted

# After this many collisions, a format is considered exhausted and each further attempt adds one digit.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 12


def _seeded_randint(seed: Column, upper_bound: Column | int, *salts: Column) -> Column:
    return pmod(xxhash64(seed, *salts), upper_bound).cast("int")


def _pick_character(alphabet: Column, seed: Column, index: Column) -> Column:
    return substr(alphabet, 1 + _seeded_randint(seed, length(alphabet), index), lit(1))


def _scramble(value: Column, seed: Column, has_area_code: Column) -> Column:
    """Replace each digit and letter with a pseudorandom one of the same class. Hex values stay valid hex.

    If `has_area_code` is true, the first two digit groups start with a digit that is valid in that position.
    """

    def replace_chars(is_hexadecimal: Column) -> Column:
        def replace_char(character: Column, index: Column) -> Column:
            alphabet = (
                when(has_area_code & index.isin(0, 3), "2345678")
                .when(character.rlike(r"\d"), "0123456789")
                .when(character.rlike(r"\P{L}"), character)
                .when(is_hexadecimal, "abcdef")
                .when(character.rlike(r"\p{IsCyrillic}"), "".join(PHONEMES["Cyrillic"]))
                .when(character.rlike(r"\p{IsGreek}"), "".join(PHONEMES["Greek"]))
                .when(character.rlike("[aeiou]"), PHONEMES["Latin"][1])
                .otherwise(PHONEMES["Latin"][0])
            )
            return let(alphabet, lambda chars: _pick_character(chars, seed, index))

        return array_join(transform(split(value, ""), replace_char), "")

    return let(value.rlike("^[0-9a-f:-]+$"), replace_chars)


def _email_surrogate(value: Column, scrambled: Column) -> Column:
    suffix = substring_index(value, ".", -1)
    return concat(left(scrambled, length(value) - length(suffix)), suffix)


def _card_surrogate(value: Column, scrambled: Column) -> Column:
    """Build a Luhn-valid card number, preserving the first digit because it identifies the card scheme."""
    body = concat(left(value, lit(1)), substr(scrambled, lit(3)))
    return concat(
        body, ((10 - luhn_remainder(concat(body, lit("0")))) % 10).cast("string")
    )


def _iban_surrogate(value: Column, scrambled: Column) -> Column:
    country = left(value, lit(2))
    account = substr(scrambled, lit(5))
    return format_string(
        "%s%02d%s",
        country,
        98 - iban_remainder(concat(country, lit("00"), account)),
        account,
    )


def _ipv4_surrogate(scrambled: Column, seed: Column) -> Column:
    def generate_octet(digits: Column, index: Column) -> Column:
        octets_by_length = array(
            1 + _seeded_randint(seed, 9, index),
            10 + _seeded_randint(seed, 90, index),
            100 + _seeded_randint(seed, 155, index),
        )
        return coalesce(
            get(octets_by_length, length(digits) - 1).cast("string"), digits
        )

    return array_join(transform(split(scrambled, r"\."), generate_octet), ".")


def _generate_name(kind: Column, value: Column, seed: Column, attempt: int) -> Column:
    script = coalesce(
        *(when(value.rlike(rf"^\p{{Is{name}}}"), name) for name in PHONEMES),
        lit("Latin"),
    )
    surname_kind = when(value.rlike(FEMALE_SURNAME_ENDING), "female_surname").otherwise(
        "male_surname"
    )
    suffix_key = concat_ws(
        " ", script, when(kind == "surname", surname_kind).otherwise(kind)
    )
    suffixes = {
        f"{name} {name_kind}": options
        for name, by_kind in NAME_SUFFIXES.items()
        for name_kind, options in by_kind.items()
    }
    phonemes = {
        f"{name} {parity}": letters
        for name, alphabets in PHONEMES.items()
        for parity, letters in enumerate(alphabets)
    }

    def pick_phoneme(index: Column) -> Column:
        return _pick_character(
            look_up(phonemes, concat_ws(" ", script, (index % 2).cast("string"))),
            seed,
            index,
        )

    n_syllables = when(length(value) > 8, 3).otherwise(2) + attempt // 2
    stem = array_join(
        transform(sequence(lit(0), 2 * n_syllables - 1), pick_phoneme), ""
    )
    suffix = let(
        split(look_up(suffixes, suffix_key), " "),
        lambda choices: get(choices, _seeded_randint(seed, size(choices))),
    )
    return concat(stem, suffix)


def _build_given_name_mapping(secret: str) -> dict[str, str]:
    """Map each common given name to another of the same script and gender, using a keyed cyclic permutation."""
    mapping = {}
    for (_, kind), names in GIVEN_NAMES.items():
        shuffled_names = sorted(
            map(str.lower, names),
            key=lambda name: hashlib.sha256(f"{secret} {name}".encode()).digest(),
        )
        mapping |= {
            f"{kind} {name}": shuffled_names[i - 1]
            for i, name in enumerate(shuffled_names)
        }
    return mapping


def _propose_surrogates(entities_df: DataFrame, secret: str, attempt: int) -> DataFrame:
    """Add a candidate `surrogate` to each (`kind`, `value`, `traded`) row for the given `attempt`."""
    kind, value, template, seed, scrambled = map(
        col, ("kind", "value", "shape", "seed", "scrambled")
    )
    padding = lit("0" * max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS))
    surrogate = (
        when(kind == "email", _email_surrogate(template, scrambled))
        .when(kind == "card", _card_surrogate(template, scrambled))
        .when(kind == "iban", _iban_surrogate(template, scrambled))
        .when(kind == "ipv4", _ipv4_surrogate(scrambled, seed))
        .when(kind.isin("phone", "ssn", "secret", "ipv6"), scrambled)
        .otherwise(
            coalesce(
                when(lit(attempt == 0), col("traded")),
                _generate_name(kind, value, seed, attempt),
            )
        )
    )
    return (
        entities_df.withColumns(
            {
                "seed": sha2(
                    concat_ws(" ", lit(secret), lit(str(attempt)), kind, value), 256
                ),
                "shape": when(kind == "email", concat(padding, value)).otherwise(
                    concat(value, padding)
                ),
            }
        )
        .withColumn("scrambled", _scramble(template, seed, kind.isin("phone", "ssn")))
        .select(*entities_df.columns, surrogate.alias("surrogate"))
    )


def assign_surrogates(entities_df: DataFrame, key: str) -> DataFrame:
    """Add a unique `surrogate` to each row of a materialized table of distinct (`kind`, `value`) pairs.

    Each pass generates a candidate for every unassigned entity. A candidate is accepted unless it is
    a real value, is already assigned, or was also generated for an entity that sorts earlier.
    """
    # Query plans and logs expose literals, so use a digest instead of the key, which may be used elsewhere.
    secret = hashlib.sha256(f"surrogates {key}".encode()).hexdigest()
    pending_df = entities_df.withColumn(
        "traded",
        look_up(_build_given_name_mapping(secret), concat_ws(" ", "kind", "value")),
    )
    reserved_df = pending_df.filter("traded IS NULL").selectExpr("value AS surrogate")
    assigned_dfs = []
    is_first = (
        row_number().over(
            Window.partitionBy("surrogate").orderBy(asc_nulls_first("kind"), "value")
        )
        == 1
    )
    for attempt in count():
        candidates_df = _propose_surrogates(pending_df, secret, attempt).unionByName(
            reserved_df, allowMissingColumns=True
        )
        checked_df, metrics = hold_and_measure(
            candidates_df.withColumn(
                "stands", is_first & (col("surrogate") != col("value"))
            ).filter("kind IS NOT NULL"),
            n_collisions=count_if(~col("stands")),
        )
        assigned_dfs.append(
            checked_df.filter("stands").select(*entities_df.columns, "surrogate")
        )
        if not metrics["n_collisions"]:
            return reduce(DataFrame.union, assigned_dfs)
        pending_df = checked_df.filter("NOT stands").select(pending_df.columns)
        reserved_df = reserved_df.union(assigned_dfs[-1].select("surrogate"))


def _match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format `surrogate` with the separators and capitalization of the mention it replaces."""

    def substitute_char(character: Column, index: Column) -> Column:
        position = regexp_count(left(mention, index + 1), lit(r"\w"))
        return when(
            character.rlike(r"\w"), substr(surrogate, position, lit(1))
        ).otherwise(character)

    def match_case(new_char: Column, old_char: Column) -> Column:
        return when(old_char != lower(old_char), upper(new_char)).otherwise(new_char)

    extra_chars = substr(surrogate, regexp_count(mention, lit(r"\w")) + 1)
    grouped = concat(
        array_join(transform(split(mention, ""), substitute_char), ""), extra_chars
    )
    formatted = when(kind.isin(*GROUPED_KINDS), grouped).otherwise(surrogate)
    case_template = when(kind.endswith("name"), left(mention, lit(1))).otherwise(
        mention
    )
    return array_join(
        zip_with(split(formatted, ""), split(case_template, ""), match_case), ""
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    def append_replacement(segment: Column, match: Column) -> Column:
        return concat(
            segment, coalesce(try_element_at(edits.replacements, match), match, lit(""))
        )

    pattern = mention_pattern(edits.with_names)
    return array_join(
        zip_with(
            split(text, pattern),
            regexp_extract_all(text, pattern, 0),
            append_replacement,
        ),
        "",
    )


def replace_personal_data(
    docs: DataFrame, key: str, report: bool = False, length_column: str | None = None
) -> DataFrame:
    """Replace PII in `text` with surrogates, and update `length_column`, if given, for changed rows.

    `report` adds the number of distinct entities replaced, `n_entities`, and their sorted `entity_kinds`.

    Returns one row per input row, including duplicates and rows with a null ID. Only entities are
    modified: null texts, empty texts and texts without entities are unchanged. The result is deterministic
    for a given corpus and `key`. Anyone with the key or the application's query plans can verify guesses
    of the original values.

    If a format has too few unused values, such as IPv4 addresses with four single-digit octets,
    surrogates become longer than the originals to avoid collisions.
    """
    text = col("text").cast("string")
    candidates_df = docs.filter(may_contain_entities(text))
    passthrough_df = docs.filter(~may_contain_entities(text))
    mentions_df = hold(
        find_mentions(candidates_df, row_key(["text"])).withColumn(
            "entity", struct("kind", "value")
        )
    )
    entities_df = hold(
        mentions_df.groupBy("kind", "value").agg(F.count("*").alias("n_rows"))
    )
    surrogates_df = assign_surrogates(entities_df, key).selectExpr(
        "struct(kind, value) AS entity", "surrogate", "n_rows"
    )
    replacement = concat(
        "lead", _match_mention_format(col("written"), col("kind"), col("surrogate"))
    )
    summary = struct(
        map_from_entries(collect_set(struct("match", "replacement"))).alias(
            "replacements"
        ),
        F.max("with_names").alias("with_names"),
        size(collect_set("entity")).alias("n_entities"),
        sort_array(collect_set("kind")).alias("kinds"),
    )
    key_col = unique_column_name(docs, "owner")
    edits_col = unique_column_name(docs, "edits")
    edits_df = hold(
        join_salted(mentions_df, surrogates_df, "entity", "key")
        .withColumn("replacement", replacement)
        .groupBy(col("key").alias(key_col))
        .agg(summary.alias(edits_col))
    )
    # The edits grow with the corpus, so force a sort-merge join to prevent a broadcast.
    joined_df = candidates_df.join(
        edits_df.hint("merge"), row_key(["text"]) == col(key_col), "left"
    )
    result_df = joined_df.unionByName(passthrough_df, allowMissingColumns=True)
    edits = col(edits_col)
    result_df = result_df.withColumn(
        "text", when(edits.isNull(), text).otherwise(_apply_edits(text, edits))
    )
    if length_column:
        result_df = result_df.withColumn(
            length_column, nvl2(edits, length(text), col(length_column))
        )
    if report:
        n_entities = coalesce(edits.n_entities, lit(0))
        kinds = coalesce(edits.kinds, array())
        result_df = result_df.withColumns(
            {"n_entities": n_entities.cast("long"), "entity_kinds": kinds}
        )
    return result_df.drop(key_col, edits_col)
