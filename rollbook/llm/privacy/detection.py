"""Detect PII mentions in text and resolve each mention to a normalized entity."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from rollbook.llm.privacy.names import STREET_ENDINGS, STREET_WORDS
from rollbook.llm.privacy.persons import (
    BEGIN,
    CAPITALISED,
    END,
    FULL_NAME,
    STANDALONE_WORD,
    WORD_CHARACTER,
    split_name,
)

# Maps each international bank account number (IBAN) length to the European countries that use it.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT",
    28: "CY|HU|PL",
    31: "MT",
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_WORD = "(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
# An unquoted value after a colon must contain a digit, to avoid false positives such as "The secret: patience".
_SECRET_LABEL = rf"""(?:{_SECRET_WORD}["']? ?(?:= ?["']?|: ?["']|: (?=[^\s"',;]{{0,40}}\d))|Bearer (?=[\w-]{{16}}))"""
_URL_USER = r"[a-z][a-z0-9+]{1,20}+://[^\s:/@]{1,64}+:"
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[opsu]_|[sp]k_live_|sk-|xox[abp]-)"
_HEX = "[0-9A-Fa-f]"
_HEXTET = rf"(?::{_HEX}{{1,4}})"
# The first hextet of a global, private or link-local IPv6 address.
_IPV6_RANGE = rf"(?:[23]{_HEX}{{3}}|(?i:f[cd]){_HEX}{{2}}|(?i:fe80))"
_EMAIL_DOMAIN = (
    rf"(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}[\p{{L}}&&{WORD_CHARACTER}]{{2,24}}"
)
_NORTH_AMERICAN_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
_SPACED_PHONE = r"(?<!\d )[2-9]\d\d \d{3} \d{4}(?! \d)"
_CHINESE_MOBILE = r"(?<![\x00-\x7F])1[3-9]\d{9}"
_IBANS = [
    rf"(?:{codes})(?: ?[A-Z\d]){{{length - 2}}}"
    for length, codes in IBAN_COUNTRIES.items()
]
_STREET_WORD = f"(?:{'|'.join(STREET_WORDS)})"
_AFTER_STREET_ENDING = f"(?<=(?:{'|'.join(STREET_ENDINGS)}) )"
_NUMBER_AND_STREET = rf"\d{{1,5}} (?:{CAPITALISED} ){{1,3}}{_STREET_WORD}"

# Regexes for every PII kind except names, in order of precedence. Every repeated group is bounded.
PII_PATTERNS = {
    "email": rf"{WORD_CHARACTER}[{WORD_CHARACTER}._%+-]{{0,63}}+@{_EMAIL_DOMAIN}",
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6_address": rf"{_IPV6_RANGE}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
    "mac_address": rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}|(?![\d-]{{17}}){_HEX}{{2}}(?:-{_HEX}{{2}}){{5}}",
    "iban": rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(_IBANS)})",
    "card": r"(?<!\d\.)\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": rf"{_NORTH_AMERICAN_PHONE}|\+\d(?:[ .-]?\d){{8,14}}|{_SPACED_PHONE}|{_CHINESE_MOBILE}",
    "secret": rf"""{_SECRET_LABEL}[^\s"',;]{{5,}}[^\s"',;.]|{_KEY_PREFIX}[\w-]{{16,}}+|{_URL_USER}[^\s/@]++(?=@)""",
    "street_address": rf"{_NUMBER_AND_STREET}|{CAPITALISED} {_AFTER_STREET_ENDING}\d{{1,4}}+[a-z]?(?![.-]\d)",
}
NAME_KIND = "name"
# Kinds that are compared ignoring case and separators.
IDENTIFIER_KINDS = (
    "ipv6_address",
    "mac_address",
    "iban",
    "card",
    "national_id",
    "phone",
)

# Mention prefixes that are not part of the entity: an IPv6 range, a country code, or a secret's label and vendor prefix.
_PREFIX_PATTERNS = {
    "ipv6_address": f"^{_IPV6_RANGE}",
    "phone": r"^\+(?:\d{1,3}(?=\D)|\d)",
    "secret": rf"^(?:{_SECRET_LABEL}|{_URL_USER})?(?:{_KEY_PREFIX}(?=.{{6}}))?",
}

_ANY_PII_PATTERN = "|".join(PII_PATTERNS.values())

# Every mention contains a match for one of these. None starts with a lowercase letter, so ordinary prose is skipped quickly.
_PREFILTER_PATTERNS = (
    "[@=]",
    r""":(?: ?["']| \S{0,40}\d)""",
    "Bearer ",
    r"[A_-][\w-]{16}",
    r"\d\.\d+\.\d",
    r"\d(?:[ .-]?\d){6}",
    r"[A-Z]{2}\d\d",
    rf":{_HEX}{{0,4}}:|-{_HEX}{{2}}-",
    rf"(?=\d)(?:{_NUMBER_AND_STREET}|{_AFTER_STREET_ENDING})",
    FULL_NAME,
)
# Listing the letters individually compiles to a single table lookup, whereas each range would need a separate check.
_NON_PROSE_LOOKAHEAD = (
    rf"(?![{string.ascii_lowercase}{bytes(range(0xDF, 0x100)).decode('latin-1')} ,.\n])"
)
_PREFILTER_REGEX = f"{_NON_PROSE_LOOKAHEAD}(?:{'|'.join(_PREFILTER_PATTERNS)})"


def may_contain_mentions(text: Column) -> Column:
    """Return whether the text may contain PII to replace. Null text returns false."""
    return coalesce(
        text.rlike(_PREFILTER_REGEX)
        & text.rlike(_join_with_boundaries(_ANY_PII_PATTERN, FULL_NAME)),
        lit(False),
    )


def split_at_mentions(text: Column) -> Column:
    """Split text into a struct of candidate ``mentions`` and the ``gaps`` before, between and after them.

    If the text contains a person's name, every standalone capitalised word is also a candidate, so that a later
    "Smith" can be linked to "Mary Smith". The patterns are static and do not grow with the number of names.
    """

    def split_on(*patterns: str) -> Column:
        mentions = regexp_extract_all(text, lit(_join_with_boundaries(*patterns)), 0)
        return struct(
            split(text, _join_with_boundaries(*patterns)).alias("gaps"),
            mentions.alias("mentions"),
        )

    has_full_name = text.rlike(_NON_PROSE_LOOKAHEAD + _join_with_boundaries(FULL_NAME))
    return when(
        has_full_name, split_on(_ANY_PII_PATTERN, FULL_NAME, STANDALONE_WORD)
    ).otherwise(split_on(_ANY_PII_PATTERN))


def classify_mention(mention: Column) -> Column:
    # Append "@" because the URL password pattern needs it as a lookahead.
    suffixed_mention = concat(mention, lit("@"))
    matches = (
        when(suffixed_mention.rlike(f"^(?:{pattern})@$"), kind)
        for kind, pattern in PII_PATTERNS.items()
    )
    return coalesce(*matches, lit(NAME_KIND))


def is_confident_match(mention: Column, kind: Column, gap_before: Column) -> Column:
    """Return false for a standalone word with no preceding name cue, or for grouped card digits that fail the Luhn check."""
    has_name_cue = concat(right(gap_before, lit(16)), mention).rlike(
        rf"{_join_with_boundaries(FULL_NAME)}\z"
    )
    return (
        when(
            kind == NAME_KIND, ~mention.rlike(f"^(?:{STANDALONE_WORD})$") | has_name_cue
        )
        .when(
            (kind == "card") & mention.rlike(r"\D"),
            luhn_sum(regexp_replace(mention, r"\D", "")) % 10 == 0,
        )
        .otherwise(True)
    )


def parse_mention(mention: Column, kind: Column) -> Column:
    """Parse a mention into an array of structs, one per entity, with its preserved prefix (``lead``) and ``body``."""
    prefix_cases = (
        when(kind == kind_name, regexp_extract(mention, pattern, 0))
        for kind_name, pattern in _PREFIX_PATTERNS.items()
    )
    prefix = coalesce(*prefix_cases, lit(""))
    single_part = struct(
        prefix.alias("lead"), substr(mention, F.length(prefix) + 1).alias("body")
    )
    return when(kind == NAME_KIND, split_name(mention)).otherwise(array(single_part))


def normalize_entity(body: Column, kind: Column) -> Column:
    """Normalize a mention's body (without its prefix) to the canonical form shared by all variants of the entity."""
    identifier = lower(regexp_replace(body, r"\W", ""))
    return (
        when(kind.isin(*IDENTIFIER_KINDS), identifier)
        .when(kind.isin("email", NAME_KIND), lower(body))
        .otherwise(body)
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)


def _join_with_boundaries(*patterns: str) -> str:
    return f"{BEGIN}(?:{'|'.join(patterns)}){END}"
