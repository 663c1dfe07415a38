"""Tests for person name pseudonymization. All names in this file are fictional."""

from __future__ import annotations

import re
from itertools import chain

import pytest

from rollbook.llm.privacy.names import GIVEN_NAME_ENDINGS, GIVEN_NAMES
from rollbook.llm.privacy.surrogates import replace_personal_data
from tests.llm.corpus import documents, generate_prose
from tests.support import collect_sorted_tuples

# Braces mark the spans that must be replaced; all other text must remain unchanged.
ANNOTATED_TEXTS = [
    "Dr. {Kevin} {Johnson} is in.",
    "Mrs. {Priya} {Sharma} called. {Sharma} left. Nobody followed.",
    "Herr Prof. Dr. {Ottokar} {Brandl} und Frau {Brandl}-{Huber}",
    "{Juan} {García} {López} vive aquí.",
    "{MARY} {SMITH} and {Mary} {Smith}",
    "{Mary} {J}. {Smith} met {Tobias} {K}. {Wendt}. The End",
    "{Peter} van der {Berg} and {María} de la {Vega}",
    "Yesterday {Emma} {Watkins} sang. Then {Watkins}' dog barked.",
    "My name is {Zoltan}. {Zoltan} means nothing.",
    "Dear {Ngozi} {Okafor},\nthanks.\nRegards,\n{Tariq}",
    "Later, {Siobhan} {O'Dwyer} said no.",
    "قال الدكتور {محمد} {الحسيني} في الصباح",
    "今天{王小明}先生来了，我叫{李娜}。",
    "{王}先生和{李}女士",
    "Smith and Berg are nobody here, nor is Mary.",
]


def redact_texts(spark, texts: list[str]) -> list[str]:
    result = replace_personal_data(documents(spark, enumerate(texts)), "test key")
    return [text for _, text in collect_sorted_tuples(result.select("doc_id", "text"))]


@pytest.fixture(scope="module")
def pairs(spark) -> dict[str, list[tuple[str, str]] | str]:
    """Map each annotated text to its (name, surrogate) pairs, or to the redacted text if anything else changed."""
    replacements = {}
    for marked, redacted in zip(
        ANNOTATED_TEXTS,
        redact_texts(spark, [re.sub("[{}]", "", text) for text in ANNOTATED_TEXTS]),
        strict=True,
    ):
        segments = re.split("[{}]", marked)
        match = re.fullmatch(r"([\w']+)".join(map(re.escape, segments[::2])), redacted)
        replacements[marked] = (
            list(zip(segments[1::2], match.groups(), strict=True))
            if match
            else redacted
        )
    return replacements


@pytest.mark.parametrize("marked", ANNOTATED_TEXTS)
def test_replaces_full_names_and_preserves_surrounding_text(pairs, marked):
    assert isinstance(pairs[marked], list), pairs[marked]
    for old, new in pairs[marked]:
        assert old.lower() not in new.lower()
        assert (new.isupper(), new[0].isupper(), new < "\u0250") == (
            old.isupper(),
            old[0].isupper(),
            old < "\u0250",
        )


def test_surrogate_mapping_is_one_to_one_ignoring_case(pairs):
    lowercase_pairs = {
        (old.lower(), new.lower()) for old, new in chain(*pairs.values())
    }
    assert (
        len(lowercase_pairs)
        == len({old for old, _ in lowercase_pairs})
        == len({new for _, new in lowercase_pairs})
    )


def test_infers_gender_of_unlisted_name_from_title(pairs):
    surrogates = dict(chain(*pairs.values()))
    assert surrogates["Priya"] in GIVEN_NAMES["Latin", "female"]
    assert surrogates["Ottokar"] in GIVEN_NAMES["Latin", "male"]


def test_long_text_with_all_listed_names_preserves_gender_without_collisions(spark):
    genders = {
        name: gender
        for gender in ("female", "male")
        for name in GIVEN_NAMES["Latin", gender]
    }
    family_names = sorted({f"Q{word}" for word in generate_prose(0, 20_000).split()})
    people = list(zip(list(genders) * 100, family_names, strict=False))
    (redacted,) = redact_texts(
        spark,
        [
            " ".join(
                f"{given} {family} came, and {family} left." for given, family in people
            )
        ],
    )
    surrogates = re.findall(r"(\w+) (\w+) came, and \2 left\.", redacted)
    assert (
        len(surrogates)
        == len(people)
        == len({family for _, family in surrogates})
        > 4000
    )
    for (given, family), (new_given, new_family) in zip(
        people, surrogates, strict=True
    ):
        assert (
            new_given.endswith(tuple(GIVEN_NAME_ENDINGS["Latin", genders[given]]))
            and new_given not in genders
        )
        assert (
            given.lower() not in new_given.lower()
            and family.lower() not in new_family.lower()
        )
