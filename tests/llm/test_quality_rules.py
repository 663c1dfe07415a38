from __future__ import annotations

import random
import string
from collections import Counter

from pyspark.sql.functions import lit

from rollbook.llm.quality_rules import (
    POLICIES,
    RULES,
    compute_rule_ablations,
    apply_policy,
    build_quality_ledger,
    filter_by_policy,
    build_rule_mask,
)
from rollbook.llm.queries import rule_ablations, rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    are_extra_columns_preserved,
    generate_prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    crosscheck_rows,
    collect_dicts,
    collect_sorted_tuples,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic, deliberately degraded texts, each paired with the rules it is expected to fail.
CASES = [
    (generate_prose(0), ()),
    (None, ("too_short",)),
    (f"{generate_prose(1, 40)} {generate_prose(1, 40)}", ("repeated_windows",)),
    (generate_prose(2).replace(" ", "$ "), ("symbol_heavy",)),
    (generate_prose(3).upper(), ("shouting",)),
    (generate_prose(4).replace(" ", " again "), ("one_word_dominates",)),
    (generate_prose(5).replace(" ", " 1234 "), ("one_word_dominates", "few_letters")),
    (generate_prose(6, syllables="a b c d e f g h i j k l m n"), ("odd_word_length",)),
    (generate_prose(7) + f"\n{'long' * 20} line" * 4, ("repeated_lines",)),
]


def test_stored_documents_match_reference_sql(spark, tables):
    verdicts = rule_verdicts(spark, tables)
    expected = crosscheck_rows("text_measurements", tables)
    assert_same_rows(collect_dicts(verdicts.select(*BASE_COLUMNS)), expected)
    assert verdicts.filter("base_failed AND kept").isEmpty()
    too_short = rule_ablations(spark, tables).filter("rule = 'too_short'").first()
    assert too_short.docs_failing == sum(row["n_words"] < 50 for row in expected)


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    random_texts = [
        "".join(
            rng.choices(["a", "b", "é#", " ", " ", "\n", "\r"], k=rng.randrange(60))
        )
        for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "a a a a", "a a a"]
    docs = documents(spark, enumerate(texts)).withColumn("source", lit("made up"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = crosscheck_rows("text_measurements", str(tmp_path))
    assert_same_rows(
        collect_dicts(rule_verdicts(spark, str(tmp_path)).select(*BASE_COLUMNS)),
        expected,
    )


def test_policies_and_ablations_require_only_persisted_ledger(spark, tmp_path):
    build_quality_ledger(
        documents(spark, enumerate(text for text, _ in CASES)), str(tmp_path / "ledger")
    )
    ledger = spark.read.parquet(str(tmp_path / "ledger"))
    assert collect_sorted_tuples(ledger.select("doc_id", "failures")) == list(
        enumerate(build_rule_mask(*rules) for _, rules in CASES)
    )
    kept_ids = [
        [
            row[0]
            for row in collect_sorted_tuples(
                apply_policy(ledger, POLICIES[version]).filter("kept")
            )
        ]
        for version in (1, 2)
    ]
    assert kept_ids == [[0, 3, 4, 5, 6, 7, 8], [0, 5, 7]]

    ablations = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(compute_rule_ablations(ledger))
    }
    assert len(ablations) == len(POLICIES) * len(RULES)
    assert ablations[1, "repeated_windows"] == ablations[2, "shouting"] == (1, 1, 80)
    assert ablations[1, "shouting"] == ablations[2, "odd_word_length"] == (1, 0, 0)
    assert ablations[2, "one_word_dominates"] == (2, 1, 159)


def test_filter_leaves_passing_rows_unchanged(spark):
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                (1, generate_prose(0)),
                (1, generate_prose(0)),
                (None, generate_prose(0)),
                (2, ""),
            ],
        ),
        "kept",
        "n_words",
    )
    rows = collect_dicts(filter_by_policy(docs))
    assert [list(row) for row in rows] == [
        docs.columns
    ] * 3 and are_extra_columns_preserved(rows)


def test_empty_input_produces_empty_ledger(spark):
    ledger = build_quality_ledger(documents(spark, []))
    assert collect_dicts(ledger) == collect_dicts(compute_rule_ablations(ledger)) == []


def reference_measurements(text: str) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram in repeated
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_lines": len(lines),
        "dup_line_bytes": sum(
            len(line.encode()) * (count - 1) for line, count in Counter(lines).items()
        ),
        "n_bytes": len(text.encode()),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_capitals": sum(map(text.count, string.ascii_uppercase)),
    }


def test_measurements_match_reference_implementation_including_large_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices([*"aB7é#  \n\n\r", "ab ba ", "漢"], k=rng.randrange(80)))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "\n".join([generate_prose(5, 30_000)] * 15),
    ]
    for row in collect_dicts(
        build_quality_ledger(documents(spark, enumerate(texts))).drop("failures")
    ):
        text = texts[row.pop("doc_id")]
        assert row == reference_measurements(text or "")
