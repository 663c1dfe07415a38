"""Generate realistic surrogate values for entities and format them to match each mention."""

from __future__ import annotations

import random
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    left,
    length,
    lit,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_instr,
    regexp_replace,
    regexp_substr,
    repeat,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from rollbook.functions.literals import string_array_literal
from rollbook.llm.privacy.detection import IDENTIFIER_KINDS, NAME_KIND, luhn_sum
from rollbook.llm.privacy.names import (
    CAPITALS,
    FAMILY_NAME_ENDINGS,
    GIVEN_NAME_ENDINGS,
    GIVEN_NAMES,
    LETTERS,
    STREET_ENDINGS,
    STREET_WORDS,
    VOWELS,
)

_HEX_DIGITS = "0123456789abcdef"

# Lengthen the surrogate after this many collisions, since all values of the current length may be taken.
_ATTEMPTS_PER_WORD_LENGTH = 2
_ATTEMPTS_PER_NUMBER_LENGTH = 8


def generate_surrogate(
    kind: Column, entity: Column, gender: Column, seed: Column, attempt: int
) -> Column:
    """Generate a candidate surrogate of the same kind, script and format, deterministically from the secret ``seed``.

    A non-null ``gender`` marks a word as a given name even if it is not in ``GIVEN_NAMES``.
    """
    extra_syllables = attempt // _ATTEMPTS_PER_WORD_LENGTH
    extra_digits = attempt // _ATTEMPTS_PER_NUMBER_LENGTH
    padded_entity = concat(entity, lit("1" * extra_digits))
    return (
        when(kind == NAME_KIND, _generate_name(entity, gender, seed, extra_syllables))
        .when(
            kind == "email",
            _randomize_keeping_suffix(entity, r"\.\p{L}+", seed, extra_syllables),
        )
        .when(
            kind == "ip_address",
            _generate_ip_address(entity, seed, any_width=extra_digits > 0),
        )
        .when(
            kind.isin("ipv6_address", "mac_address"),
            _randomize_characters(padded_entity, seed, _HEX_DIGITS),
        )
        .when(
            kind == "street_address",
            _generate_street_address(entity, seed, extra_digits),
        )
        .when(kind == "iban", _generate_iban(entity, seed))
        .when(kind == "card", _generate_card_number(padded_entity, seed))
        .when(kind == "secret", _generate_secret(padded_entity, seed))
        .otherwise(_generate_number(padded_entity, seed))
    )


def match_mention_format(kind: Column, surrogate: Column, body: Column) -> Column:
    """Apply the separators or letter case of a mention's ``body`` to the surrogate."""
    characters = split(surrogate, "")
    separated_chars = zip_with(
        split(body, r"\w"),
        characters,
        lambda separator, character: concat_ws("", separator, character),
    )
    identifier = array_join(separated_chars, "")
    cased_chars = zip_with(characters, split(body, ""), _match_case)
    return (
        when(kind.isin(*IDENTIFIER_KINDS), _match_case(identifier, body))
        .when(kind == "email", array_join(cased_chars, ""))
        .when(
            kind == NAME_KIND,
            when(body.rlike(r"\p{Ll}"), array_join(cased_chars, "")).otherwise(
                upper(surrogate)
            ),
        )
        .otherwise(surrogate)
    )


def substitute_initial(letter: Column, key: str) -> Column:
    """Map an initial to another in the same script using a keyed cyclic permutation, so initials never collide."""
    cycles = [
        "".join(random.Random(f"{key} {capitals}").sample(capitals, len(capitals)))
        for capitals in CAPITALS
    ]
    return translate(
        letter, "".join(cycles), "".join(cycle[1:] + cycle[0] for cycle in cycles)
    )


def _seeded_randint(
    seed: Column, position: Column | int, upper_bound: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(position)), lit(upper_bound)).cast("int")


def _match_case(value: Column, model: Column) -> Column:
    return when(model.rlike(r"\p{Lu}"), upper(value)).otherwise(value)


def _get_replacement_alphabet(character: Column) -> Column:
    """Return the possible replacements for a character, or null if it is not alphanumeric."""
    return coalesce(
        when(character.rlike(r"\p{N}"), string.digits),
        *(
            when(character.rlike(f"(?iu)[{vowels}]"), vowels)
            for vowels in VOWELS.values()
        ),
        *(
            when(character.rlike(rf"\p{{Is{script}}}"), letters)
            for script, letters in LETTERS.items()
        ),
        when(character.rlike(r"\p{L}"), LETTERS["Latin"]),
    )


def _randomize_characters(
    template: Column, seed: Column, alphabet: str | None = None
) -> Column:
    """Randomize each letter and digit within its character class, or draw every character from ``alphabet`` if given."""

    def replace_character(character: Column, position: Column) -> Column:
        alphabet_array = array(
            lit(alphabet) if alphabet else _get_replacement_alphabet(character)
        )
        replacement = transform(
            alphabet_array,
            lambda chars: substring(
                chars, _seeded_randint(seed, position, length(chars)) + 1, 1
            ),
        )[0]
        return coalesce(replacement, character)

    characters = split(template, "")
    return array_join(
        zip_with(transform(characters, replace_character), characters, _match_case), ""
    )


def _randomize_keeping_suffix(
    value: Column, suffix_pattern: str, seed: Column, extra_syllables: int
) -> Column:
    """Randomize the value, preserving any suffix matching ``suffix_pattern`` and prepending ``extra_syllables`` letter pairs."""
    stem, suffix = (
        regexp_extract(value, f"^(.{{1,2}}+.*?)({suffix_pattern})?$", group)
        for group in (1, 2)
    )
    return concat(
        _randomize_characters(
            concat(repeat(left(stem, lit(2)), extra_syllables), stem), seed
        ),
        suffix,
    )


def _generate_name(
    name: Column, gender: Column, seed: Column, extra_syllables: int
) -> Column:
    """Generate a given name of the same script and gender, or a pronounceable family name with the same gendered suffix.

    Early attempts draw given names from ``GIVEN_NAMES``. In a large corpus all of those collide with real names,
    so later attempts build a name from random syllables and a gendered suffix.
    """
    known_names = {
        script_and_gender: string_array_literal(map(str.lower, names))
        for script_and_gender, names in GIVEN_NAMES.items()
    }

    def generate_given_name(script: str, name_gender: str) -> Column:
        if not extra_syllables:
            return _seeded_choice(known_names[script, name_gender], seed)
        alphabets = [
            LETTERS[script],
            *[VOWELS.get(script, LETTERS[script]), LETTERS[script]] * extra_syllables,
        ]
        stem = (
            substring(lit(chars), _seeded_randint(seed, position, len(chars)) + 1, 1)
            for position, chars in enumerate(alphabets)
        )
        return concat(
            *stem,
            _seeded_choice(
                string_array_literal(GIVEN_NAME_ENDINGS[script, name_gender]), seed
            ),
        )

    gender_lookups = (
        when(array_contains(names, name), name_gender)
        for (_, name_gender), names in known_names.items()
    )
    resolved_gender = coalesce(*gender_lookups, gender)
    given_name_cases = (
        when(
            name.rlike(rf"^\p{{Is{script}}}") & (resolved_gender == name_gender),
            generate_given_name(script, name_gender),
        )
        for script, name_gender in known_names
    )
    return coalesce(
        *given_name_cases,
        _randomize_keeping_suffix(
            name, "|".join(FAMILY_NAME_ENDINGS), seed, extra_syllables
        ),
    )


def _seeded_choice(choices: Column, seed: Column) -> Column:
    return choices[_seeded_randint(seed, -1, size(choices))]


def _generate_ip_address(address: Column, seed: Column, any_width: bool) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        if any_width:
            return _seeded_randint(seed, position, 256)
        min_value, num_values = (
            lit(by_width)[length(octet) - 1]
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return min_value + _seeded_randint(seed, position, num_values)

    return array_join(
        transform(split(address, r"\."), replace_octet).cast("array<string>"), "."
    )


def _generate_number(digits: Column, seed: Column) -> Column:
    """Generate random digits, with a leading zero only if the original has one."""
    first_digit = when(digits.startswith("0"), 0).otherwise(
        _seeded_randint(seed, -1, 7) + 2
    )
    return concat(
        first_digit.cast("string"),
        _randomize_characters(substr(digits, lit(2)), seed, string.digits),
    )


def _generate_card_number(digits: Column, seed: Column) -> Column:
    """Generate a number for the same card network that passes the Luhn check."""
    payload = concat(
        left(digits, lit(1)),
        _randomize_characters(substr(digits, lit(3)), seed, string.digits),
    )
    check_digit = pmod(-luhn_sum(concat(payload, lit("0"))), lit(10))
    return concat(payload, check_digit.cast("string"))


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN for the same country with valid mod-97 check digits."""
    country = left(iban, lit(2))
    account = _randomize_characters(substr(iban, lit(5)), seed)

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def _generate_street_address(
    address: Column, seed: Column, extra_digits: int
) -> Column:
    """Generate a new street name and house number, preserving the street type."""
    template = regexp_replace(address, r"\d+", "1" * extra_digits + "$0")
    street_type_pattern = lit(
        rf"(?:{'|'.join([*STREET_WORDS, *STREET_ENDINGS])})(?=$| \d)"
    )
    surrogate = overlay(
        _randomize_characters(template, seed),
        regexp_substr(template, street_type_pattern),
        regexp_instr(template, street_type_pattern),
    )
    return regexp_replace(surrogate, r"(?<!\d)0", "1")


def _generate_secret(secret: Column, seed: Column) -> Column:
    """Generate a random secret. Hex secrets stay hex; those with fewer than four alphanumerics keep only their length."""
    return (
        when(
            secret.rlike("^[0-9]*+[a-f][0-9a-f]*+$"),
            _randomize_characters(secret, seed, _HEX_DIGITS),
        )
        .when(
            regexp_count(secret, lit(r"[\p{L}\p{N}]")) < 4,
            _randomize_characters(secret, seed, string.ascii_lowercase),
        )
        .otherwise(_randomize_characters(secret, seed))
    )
