"""Build the exact vocabulary of a corpus and encode texts as the output units that a neural model predicts.

A text's tokens are its words, ASCII-lowercased, plus one end-of-sequence (EOS) token. EOS and the most frequent
words (optionally all words) each get a dedicated unit. Every other word, in or out of vocabulary, is hashed by its
suffix into a bucket unit. Unit ids are ordered by suffix bucket, so adjacent units tend to have similar usage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from rollbook.llm.batches import (
    iter_chunk_slices,
    map_text_batches,
    struct_array,
    apply_text_udf,
)
from rollbook.llm.words import (
    WordBuffer,
    to_binary_array,
    get_bytes_and_offsets,
    factorize,
)
from rollbook.outputs.scratch import materialize

# Additive smoothing constant, applied to the counts of both seen and unseen tokens.
SMOOTHING = 0.5
WORD_UNITS = 100_000
UNIT_DTYPE = np.dtype("<i4")

# Words are never empty, so the empty string can represent EOS. It maps to the first unit.
_EOS_TOKEN = ""
_EOS_UNIT = 0
_SUFFIX_BYTES = 3
_BYTES_PER_COMMON_WORD = 32
_CHUNK_BYTES = 5 * 2**20
_ENCODED_SCHEMA = (
    "units binary, n_known bigint, log_counts double, rare_words array<string>"
)


@dataclass(frozen=True)
class Lexicon:
    """The part of a vocabulary shipped to every task: the common ``words`` and their ``counts``, most frequent first.

    ``units`` holds the unit ids of the first ``word_units`` words, followed by those of the suffix buckets.
    """

    words: pa.Array
    counts: np.ndarray
    end_marks: int
    word_units: int
    units: np.ndarray

    def encode(self, texts: pa.Array) -> pa.StructArray:
        words = WordBuffer.of(texts, lower=True)
        text_indices, (word_codes, distinct_words) = words.owners, factorize(
            words.strings()
        )
        ranks = (
            pc.index_in(distinct_words, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        suffix_indices = self.word_units + _hash_suffixes(
            distinct_words, len(self.units) - self.word_units
        )
        units = self.units[np.where(ranks < self.word_units, ranks, suffix_indices)]
        units_with_eos = np.insert(units[word_codes], words.firsts[1:], _EOS_UNIT)

        log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)[ranks][word_codes]
        rare_indices = np.flatnonzero((ranks == len(self.words))[word_codes])
        rare_bounds = np.searchsorted(rare_indices, words.firsts)
        return struct_array(
            units=to_binary_array(
                units_with_eos, words.firsts + np.arange(len(texts) + 1)
            ),
            n_known=words.counts - np.diff(rare_bounds) + (self.end_marks > 0),
            log_counts=np.bincount(text_indices, log_counts, len(texts))
            + np.log10(self.end_marks + SMOOTHING),
            rare_words=pa.ListArray.from_arrays(
                rare_bounds.astype(np.int32),
                distinct_words.take(word_codes[rare_indices]),
            ),
        )


@dataclass(frozen=True)
class Vocabulary:
    """Exact token counts for a corpus.

    ``tokens`` is the total token count and ``size`` the distinct count. ``rare`` holds the words not in the lexicon.
    A unit's ``mass`` is the smoothed count of its words, plus that of one unknown word if it is a suffix bucket.
    """

    tokens: int
    size: int
    lexicon: Lexicon
    rare: DataFrame
    mass: np.ndarray

    def encode(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols``, a unique ``serial`` id and each text's ``units``, materialized for reuse.

        ``n_known`` and ``log_counts`` (the sum of log10 smoothed counts) cover only the tokens in the
        lexicon; the others are listed in ``rare_words``.
        """
        encoded_col = apply_text_udf(
            self.lexicon.encode, _ENCODED_SCHEMA, size=_CHUNK_BYTES
        ).alias("encoded")
        serial_col = monotonically_increasing_id().alias("serial")
        return materialize(
            docs.select(*passthrough_cols, encoded_col).select(
                *passthrough_cols, serial_col, "encoded.*"
            )
        )

    def look_up_rare(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``rare_known`` and ``rare_log_counts`` per ``serial``, to complete the statistics from ``encode``.

        Words that are frequent in the training corpus never reach this join. The AQE skew join can split any
        other hot key, because nothing downstream depends on the join's partitioning.
        """
        occurrences_df = encoded_df.select(
            "serial", explode("rare_words").alias("word")
        )
        joined_df = occurrences_df.join(self.rare.hint("merge"), "word", "left")
        log_count = log10(coalesce("count", lit(0)) + SMOOTHING)
        return joined_df.groupBy("serial").agg(
            count("count").alias("rare_known"),
            F.sum(log_count).alias("rare_log_counts"),
        )


def build_vocabulary(
    docs: DataFrame,
    word_units: int | None = WORD_UNITS,
    ending_units: int = 256,
    max_common_words: int = 2**21,
) -> Vocabulary:
    """Build a vocabulary by counting every token in ``docs``. A null text contributes only an EOS token.

    A word enters the lexicon if its relative frequency exceeds ``1 / max_common_words`` per 32 bytes of its length,
    which bounds the lexicon's size. All other words stay in a DataFrame and are looked up with a join, so every
    count is exact. The ``word_units`` most frequent lexicon words get dedicated units. If ``word_units`` is None,
    every word does, and the whole vocabulary must fit in a task's memory.
    """
    partial_counts_df = map_text_batches(
        docs.select("text"),
        partial(_count_words, ending_units),
        "word string, ending int, count bigint",
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    bucket_stats = (
        counts_df.groupBy("ending")
        .agg(F.sum("count").alias("tokens"), count("*").alias("size"))
        .collect()
    )
    total_tokens = sum(row.tokens for row in bucket_stats)
    vocab_size = sum(row.size for row in bucket_stats)
    eos_count = sum(row.tokens for row in bucket_stats if row.ending is None)

    words_df = counts_df.filter(col("word") != _EOS_TOKEN)
    min_frequency = 0 if word_units is None else 1 / max_common_words
    is_common = col("count") > total_tokens * min_frequency * ceil(
        octet_length("word") / _BYTES_PER_COMMON_WORD
    )
    common_words = (
        words_df.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    counts = common_words["count"].to_numpy()
    buckets = common_words["ending"].to_numpy()[:word_units]
    n_word_units = len(buckets)
    units = np.empty(len(buckets) + ending_units, UNIT_DTYPE)
    units[np.argsort(np.append(buckets, np.arange(ending_units)), kind="stable")] = (
        np.arange(1, len(units) + 1)
    )
    lexicon = Lexicon(
        common_words["word"].combine_chunks(), counts, eos_count, n_word_units, units
    )

    bucket_mass = np.full(ending_units, SMOOTHING)
    for row in bucket_stats:
        if row.ending is not None:
            bucket_mass[row.ending] += row.tokens + SMOOTHING * row.size
    np.subtract.at(bucket_mass, buckets, counts[:n_word_units] + SMOOTHING)
    mass = np.full(len(units) + 1, eos_count + SMOOTHING)
    mass[units] = np.append(counts[:n_word_units] + SMOOTHING, bucket_mass)
    return Vocabulary(
        total_tokens,
        vocab_size,
        lexicon,
        words_df.filter(~is_common).select("word", "count"),
        mass,
    )


def _count_words(
    ending_units: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"word": pa.string(), "ending": pa.int32(), "count": pa.int64()})
    for batch in batches:
        yield pa.record_batch([[_EOS_TOKEN], [None], [batch.num_rows]], schema=schema)
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            words, counts = (
                WordBuffer.of(batch["text"][chunk_slice], lower=True)
                .strings()
                .value_counts()
                .flatten()
            )
            yield pa.record_batch(
                [words, _hash_suffixes(words, ending_units), counts], schema=schema
            )


def _hash_suffixes(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Map each word to a bucket from 0 to ``n_buckets - 1`` using a multiplicative hash of its last bytes."""
    data, bounds = get_bytes_and_offsets(words)
    packed = np.zeros(len(words), np.int64)
    for offset_from_end in range(1, _SUFFIX_BYTES + 1):
        packed = (
            packed << 8 | data[np.maximum(bounds[1:] - offset_from_end, bounds[:-1])]
        )
    return ((packed * 0x9E3779B1 & 0xFFFFFFFF) * n_buckets >> 32).astype(np.int32)
