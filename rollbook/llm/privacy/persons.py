"""Detect and parse person names.

A sequence of capitalised words is a name if it starts with a title or a common given name, follows a cue such as
"my name is", has a middle initial, or precedes a verb such as "said". The match covers the whole sequence, including
initials, particles and additional family names. Detection in caseless scripts relies only on titles and common names.
Every repetition is bounded, so matching time is linear in the text length.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, coalesce, lit, regexp_extract_all, when

from rollbook.llm.privacy import names


def _build_alternation(words: Iterable[str], also_capitals: bool = False) -> str:
    variants = {
        variant
        for word in words
        for variant in ([word, word.upper()] if also_capitals else [word])
    }
    return f"(?:{'|'.join(sorted(variants, key=lambda word: (-len(word), word)))})"


# Thai, Japanese and Chinese are written without spaces, so their characters are treated as word boundaries.
WORD_CHARACTER = r"[\p{L}\p{N}&&[^\u0E00-\u0E7F\u3040-\u9FFF]]"
BEGIN = f"(?<!{WORD_CHARACTER})"
END = f"(?!{WORD_CHARACTER})"
CAPITALISED = r"\p{Lu}(?:\p{Ll}{1,2}\p{Lu}|['’]\p{Lu})?\p{Ll}++"

_ARABIC_WORD = r"[\u0621-\u064A]{2,}+"
_HAN = r"[\u4E00-\u9FFF]"
_CASED_WORD = rf"(?:{CAPITALISED}|\p{{Lu}}['’]?\p{{Lu}}++)"
_NAME_CUE = rf"{_build_alternation(names.WORDS_BEFORE_NAMES)}\s"
# A standalone word that could be part of a name.
STANDALONE_WORD = f"(?!{_NAME_CUE}){_CASED_WORD}|{_ARABIC_WORD}"

_ALL_TITLES = list(chain(*names.TITLES.values()))
_TITLE = rf"(?:{_build_alternation(_ALL_TITLES)}\.?|{_build_alternation(map(str.upper, _ALL_TITLES))}\.)"
_GIVEN_NAME = _build_alternation(chain(*names.GIVEN_NAMES.values()), also_capitals=True)
_PARTICLE = _build_alternation(names.PARTICLES)
_INITIAL = r"\p{Lu}\. ?"
_STOP_WORD_LOOKAHEAD = f"(?!{_build_alternation([*names.NAME_STOP_WORDS, *_ALL_TITLES], also_capitals=True)}{END})"
_NAME_PART = f"(?=\\p{{Lu}}){_STOP_WORD_LOOKAHEAD}{_CASED_WORD}(?:-{_CASED_WORD})?{END}"
_NEXT_NAME_PART = f"(?: (?:{_INITIAL}|{_PARTICLE} ){{0,3}}{_NAME_PART})"

_MULTI_WORD_NAME_PATTERNS = (
    f"{_TITLE}(?: {_TITLE}){{0,2}}{_NEXT_NAME_PART}{{1,4}}",
    f"{_GIVEN_NAME}(?:-{_CASED_WORD})?{_NEXT_NAME_PART}{{1,3}}",
    f"{_NAME_PART} (?:{_INITIAL}){{1,2}}{_NAME_PART}{_NEXT_NAME_PART}{{0,2}}",
    f"{_NAME_PART}{_NEXT_NAME_PART}{{1,2}}(?= {_build_alternation(names.WORDS_AFTER_NAMES)}{END})",
)
_HAN_TITLE = _build_alternation(names.HAN_TITLES)
# Each alternative starts with a cheap check that rejects the first word of almost every sentence.
FULL_NAME = "|".join(
    [
        rf"(?=\p{{Lu}}[\p{{L}}'’-]{{1,40}}+\.? (?:[a-z]{{2,5}}+ ){{0,3}}+\p{{Lu}})(?:{'|'.join(_MULTI_WORD_NAME_PATTERNS)})",
        rf"(?=\p{{Lu}})(?<=[^.]\s)(?<={_NAME_CUE}){_NAME_PART}{_NEXT_NAME_PART}{{0,3}}",
        rf"(?=[\u0621-\u064A])(?:{_TITLE} |{_GIVEN_NAME} ){{1,3}}(?:{_PARTICLE} )?{_STOP_WORD_LOOKAHEAD}{_ARABIC_WORD}",
        f"[{names.HAN_FAMILY_NAMES}](?:{_HAN}{{0,2}}?(?={_HAN_TITLE})|(?<!(?!叫){_HAN}.){_HAN}{{1,2}}(?!{_HAN}))",
    ]
)

# Captures a preserved prefix (titles, particles and punctuation) and the name word that follows it.
_TITLE_OR_PARTICLE = _build_alternation(
    [*_ALL_TITLES, *names.PARTICLES], also_capitals=True
)
_PREFIX_AND_WORD = rf"\G((?:{_TITLE_OR_PARTICLE}[. ]|\P{{L}})*+)([\p{{L}}'’]++)"


def split_name(name: Column) -> Column:
    """Split a name into an array of structs, one per word, with its prefix (``lead``) and ``body``."""
    prefixes, bodies = (
        regexp_extract_all(name, lit(_PREFIX_AND_WORD), group) for group in (1, 2)
    )
    return arrays_zip(prefixes.alias("lead"), bodies.alias("body"))


def infer_gender_from_title(prefix: Column) -> Column:
    """Return ``female`` or ``male`` if the prefix of a name's first word contains a gendered title, otherwise null."""
    title_patterns = {
        gender: _build_alternation(titles, also_capitals=True)
        for gender, titles in names.TITLES.items()
        if gender
    }
    return coalesce(
        *(
            when(prefix.rlike(f"{BEGIN}{pattern}{END}"), gender)
            for gender, pattern in title_patterns.items()
        )
    )
