"""Heuristic quality rules, with results stored in a ledger of per-document failure bitmasks.

The texts are scanned once to compute metrics and evaluate every rule. Policies and ablations then read only the
ledger, so changing the rejection policy never requires another scan of the corpus.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from rollbook.llm.batches import struct_array, apply_text_udf
from rollbook.llm.rows import unnest_columns, nest_columns
from rollbook.llm.words import (
    WORD_PATTERN,
    WordBuffer,
    factorize,
    offsets_to_segment_ids,
)
from rollbook.outputs.scratch import materialize

SYMBOLS = "#*$%&|<>"

METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": f"characters out of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_lines": "lines with a word",
    "dup_line_bytes": "bytes in the duplicate lines",
    "n_bytes": "UTF-8 bytes",
    "n_letterless_words": "words without a letter",
    "n_top_word": "occurrences of the most frequent word",
    "n_capitals": "letters A to Z",
}

# SQL failure condition for each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_bytes > 20 * n_bytes",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
}


def build_rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule or more than ``tolerance`` of the ``suspect`` rules."""

    fatal: int
    suspect: int = 0
    tolerance: int = 0

    def rejects(self, failures: Column) -> Column:
        num_suspect_failures = bit_count(failures.bitwiseAND(self.suspect))
        return (failures.bitwiseAND(self.fatal) != 0) | (
            num_suspect_failures > self.tolerance
        )


# Published versions are immutable, so any earlier selection can be reproduced from its ledger.
POLICIES = {
    1: QualityPolicy(build_rule_mask("too_short", "repeated_windows")),
    2: QualityPolicy(
        fatal=build_rule_mask(
            "too_short",
            "repeated_windows",
            "symbol_heavy",
            "repeated_lines",
            "shouting",
        ),
        suspect=build_rule_mask("odd_word_length", "few_letters", "one_word_dominates"),
        tolerance=1,
    ),
}
BASE_POLICY = POLICIES[1]
CURRENT_POLICY = POLICIES[max(POLICIES)]


def evaluate_rules(docs_df: DataFrame) -> DataFrame:
    """Add all ``METRICS``, computed over the full text, and a ``failures`` bitmask of the failed rules.

    A null text is treated as empty: all its metrics are 0 and it fails only ``too_short``. Rows are
    evaluated independently, including duplicates. Existing columns with the output names are overwritten.
    A task loads each text fully into memory, along with arrays of roughly 15 times its size.
    """
    metrics_df = nest_columns(
        docs_df,
        measured=apply_text_udf(
            _compute_metrics, ", ".join(f"{name} bigint" for name in METRICS)
        ),
    )
    failures_sql = " | ".join(
        f"IF({condition}, {build_rule_mask(rule)}L, 0L)"
        for rule, condition in RULES.items()
    )
    return unnest_columns(
        metrics_df.select("row", "measured.*"), *METRICS, failures=expr(failures_sql)
    )


def build_quality_ledger(docs_df: DataFrame, path: str | None = None) -> DataFrame:
    """Write each row's ``doc_id``, metrics and ``failures`` to ``path`` and read them back.

    ``path`` must not already exist. If it is omitted, the ledger is materialised as an intermediate
    result. Empty input produces an empty ledger.
    """
    ledger_df = evaluate_rules(docs_df.select("doc_id", "text")).drop("text")
    if path is None:
        return materialize(ledger_df)
    ledger_df.write.parquet(path)
    return docs_df.sparkSession.read.parquet(path)


def apply_policy(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a ``kept`` flag that is true for rows that pass the policy."""
    return ledger_df.withColumn("kept", ~policy.rejects(col("failures")))


def filter_by_policy(
    docs_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged, in a single pass with no shuffle."""
    return unnest_columns(
        apply_policy(evaluate_rules(nest_columns(docs_df, "text")), policy).filter(
            "kept"
        )
    )


def compute_rule_ablations(ledger_df: DataFrame) -> DataFrame:
    """Count, per policy ``version`` and ``rule``, the documents that fail the rule and the effect of removing it.

    ``docs_rescued`` and ``words_rescued`` count what the policy would additionally keep without the rule.
    All totals are derived from one aggregate per distinct bitmask. An empty ledger produces no rows.
    """
    mask_counts_df = ledger_df.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_bits = expr(
        f"map({', '.join(f'{rule!r}, {build_rule_mask(rule)}L' for rule in RULES)})"
    )
    failures = col("failures")
    ablated_failures = expr("failures & ~bit")
    outcomes = [
        struct(
            lit(version).alias("version"),
            (policy.rejects(failures) & ~policy.rejects(ablated_failures)).alias(
                "rescued"
            ),
        )
        for version, policy in POLICIES.items()
    ]
    ablations_df = mask_counts_df.select(
        "*", explode(rule_bits).alias("rule", "bit")
    ).select("*", inline(array(*outcomes)))
    return ablations_df.groupBy("version", "rule").agg(
        expr("sum(IF(failures & bit != 0, docs, 0))").alias("docs_failing"),
        expr("sum(IF(rescued, docs, 0))").alias("docs_rescued"),
        expr("sum(IF(rescued, words, 0))").alias("words_rescued"),
    )


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    texts = texts.fill_null("")
    words = WordBuffer.of(texts)
    metrics = (
        _compute_character_metrics(words)
        | _compute_word_metrics(words)
        | _compute_line_metrics(texts)
    )
    return struct_array(**{name: metrics[name].astype(np.int64) for name in METRICS})


def _compute_character_metrics(words: WordBuffer) -> dict[str, np.ndarray]:
    bin_indices = offsets_to_segment_ids(words.starts[words.firsts]) * 256 + words.data
    histograms = np.bincount(bin_indices, minlength=len(words.counts) * 256).reshape(
        -1, 256
    )
    continuation_bytes = histograms[:, 0x80:0xC0].sum(axis=1)
    return {
        "word_chars": histograms.sum(axis=1) - continuation_bytes - words.counts,
        "n_symbols": histograms[:, list(SYMBOLS.encode())].sum(axis=1),
        "n_capitals": histograms[:, list(string.ascii_uppercase.encode())].sum(axis=1),
    }


def _compute_word_metrics(words: WordBuffer) -> dict[str, np.ndarray]:
    text_indices = words.owners
    num_texts = len(words.counts)
    word_ids, vocabulary = factorize(words.strings())
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    # Assign one id per (text, word) pair so that counts are per text.
    term_ids, _ = factorize(text_indices * len(vocabulary) + word_ids)
    term_counts = np.bincount(term_ids)[term_ids]
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, text_indices, term_counts)

    # A trigram can only repeat if its prefix does, so prune the candidates after each word.
    starts = words.windows(3)
    starts = starts[term_counts[starts] > 1]
    prefix_ids = term_ids[starts]
    for offset in (1, 2):
        prefix_ids, _ = factorize(
            prefix_ids * len(term_ids) + term_ids[starts + offset]
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    in_repeated_trigram = np.zeros(len(term_ids), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True

    return {
        "n_words": words.counts,
        "n_repeat_words": np.bincount(
            text_indices[in_repeated_trigram], minlength=num_texts
        ),
        "n_letterless_words": np.bincount(
            text_indices[~has_letter[word_ids]], minlength=num_texts
        ),
        "n_top_word": top_word_counts,
    }


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts.cast(pa.binary()), "\n")
    has_word = pc.match_substring_regex(lines_per_text.flatten(), WORD_PATTERN)
    lines = lines_per_text.flatten().filter(has_word)
    text_indices = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    line_ids, unique_lines = factorize(lines)
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(text_indices * len(unique_lines) + line_ids, return_index=True)[1]
    ] = False
    return {
        "n_bytes": pc.binary_length(texts).to_numpy(),
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(text_indices[is_duplicate], minlength=len(texts)),
        "dup_line_bytes": np.bincount(
            text_indices[is_duplicate],
            pc.binary_length(lines).to_numpy()[is_duplicate],
            len(texts),
        ),
    }
