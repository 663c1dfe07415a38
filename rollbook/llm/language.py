"""Language identification using hyperdimensional computing.

Each letter has a fixed random bipolar (+1/-1) vector. An n-gram is encoded by *binding* its letters: each vector
is rotated by its distance from the end, and the results are multiplied element-wise. A text's profile *bundles*
(sums) its n-grams, a language's prototype bundles its texts' profiles, and the two are compared by cosine similarity.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.batches import (
    iter_chunk_slices,
    map_text_batches,
    struct_array,
    sum_vectors,
    apply_text_udf,
)
from rollbook.llm.rows import unnest_columns, nest_columns
from rollbook.llm.words import to_bytes_list, factorize
from rollbook.session import create_local_df

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 4096

_NGRAM_SIZE = 3
_NGRAMS_PER_BATCH = 1024
_CHUNK_OPTIONS = {"size": 2**20, "row_bytes": 1024}
_PROTOTYPES_SCHEMA = (
    "languages array<string>, vectors array<double>, dimensions int, seed bigint"
)


@dataclass(frozen=True)
class TextProfiler:
    """Encodes texts as profiles. ``dimensions`` must be a multiple of 8; more separate similar languages better."""

    dimensions: int = 2048
    seed: int = 0

    def letter_bits(self, letter: str) -> np.ndarray:
        """Return a letter's vector as bits (1 for -1, 0 for +1), so that multiplication becomes XOR."""
        digest = hashlib.shake_128(f"{self.seed} {letter}".encode()).digest(
            self.dimensions // 8
        )
        return np.unpackbits(np.frombuffer(digest, np.uint8))

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return one row of bundled trigrams per text. A text without letters yields all zeros.

        Letters are lowercased, texts are space-padded, and runs of non-letters collapse to one space. A trigram
        that occurs ``n`` times has weight ``1 + floor(log2 n)``, so a repeated word cannot dominate the profile.
        """
        alphabet, codes, text_indices = _encode_characters(texts)
        bits = np.stack([self.letter_bits(letter) for letter in alphabet])
        rotated = [
            np.packbits(np.roll(bits, shift, axis=1), axis=1)
            for shift in reversed(range(_NGRAM_SIZE))
        ]
        ngrams, columns, rows, counts = _count_ngrams(
            codes, text_indices, len(alphabet), len(texts)
        )

        profiles = np.zeros((len(texts), self.dimensions), np.float64)
        for start in range(0, ngrams.shape[1], _NGRAMS_PER_BATCH):
            letters = ngrams[:, start : start + _NGRAMS_PER_BATCH]
            ngram_bits = np.bitwise_xor.reduce(
                [
                    vectors[letter]
                    for vectors, letter in zip(rotated, letters, strict=True)
                ]
            )
            batch_slice = slice(
                *np.searchsorted(columns, [start, start + _NGRAMS_PER_BATCH])
            )
            weights = np.zeros((len(texts), len(ngram_bits)), np.float32)
            weights[rows[batch_slice], columns[batch_slice] - start] = np.frexp(
                counts[batch_slice]
            )[1]
            negative_weights = weights @ np.unpackbits(ngram_bits, axis=1).astype(
                np.float32
            )
            profiles += weights.sum(axis=1, keepdims=True) - 2 * negative_weights
        return profiles


@dataclass(frozen=True)
class LanguagePrototypes:
    """One unit-length prototype vector per language, in the same order as ``languages``."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    profiler: TextProfiler

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        profiles = _normalize_rows(self.profiler.profiles(texts))
        # The last column is a sentinel for "undetermined"; it is the argmax only when there are no prototypes.
        similarities = np.column_stack(
            [profiles @ self.vectors.T, np.full(len(texts), -2.0)]
        )
        best_indices = np.where(
            profiles.any(axis=1),
            similarities.round(12).argmax(axis=1),
            len(self.languages),
        )
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        return struct_array(
            lang_pred=labels.take(best_indices),
            score=similarities.max(axis=1).clip(0, 1).round(12),
        )


def save_prototypes(
    spark: SparkSession, prototypes: LanguagePrototypes, path: str
) -> None:
    """Write the prototypes and their profiler settings as Parquet. ``path`` must not already exist."""
    row = (
        prototypes.languages,
        prototypes.vectors.ravel(),
        prototypes.profiler.dimensions,
        prototypes.profiler.seed,
    )
    create_local_df(spark, [row], _PROTOTYPES_SCHEMA).write.parquet(path)


def load_prototypes(spark: SparkSession, path: str) -> LanguagePrototypes:
    languages, vectors, dimensions, seed = (
        spark.read.schema(_PROTOTYPES_SCHEMA).parquet(path).first()
    )
    return LanguagePrototypes(
        tuple(languages),
        np.reshape(vectors, (len(languages), dimensions)),
        TextProfiler(dimensions, seed),
    )


def fit_language_prototypes(
    docs: DataFrame, profiler: TextProfiler = TextProfiler()
) -> LanguagePrototypes:
    """Fit one prototype per ``lang`` by summing the profiles of each row's full ``text``.

    Rows with a null language or no letters are ignored, and duplicates are counted each time.
    All sums are integers, so the result is independent of partitioning. More than ``MAX_LANGUAGES``
    labels raise ``ValueError``, which bounds the data collected to the driver and sent to executors.
    """

    def sum_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(profiler.dimensions, np.int64)
        )
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_chunk_slices(texts, **_CHUNK_OPTIONS):
                    sums[language.as_py()] += (
                        profiler.profiles(texts[chunk]).sum(axis=0).astype(np.int64)
                    )
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    partial_sums = map_text_batches(
        docs.select("lang", "text").dropna(),
        sum_profiles,
        "lang string, vector array<bigint>",
    )
    totals = (
        sum_vectors(partial_sums, "lang")
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if totals.num_rows > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    vectors = (
        pc.list_flatten(totals["vector"])
        .to_numpy()
        .reshape(-1, profiler.dimensions)
        .astype(np.float64)
    )
    return LanguagePrototypes(
        tuple(totals["lang"].to_pylist()), _normalize_rows(vectors), profiler
    )


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Add ``lang_pred``, the nearest language to the full text, and ``score``, its cosine similarity clipped at 0.

    Null texts and texts without letters get ``und`` and 0, as do all texts if there are no prototypes. Ties
    go to the language that sorts first. Existing columns with these names are replaced; row count is preserved.
    Each text is processed in memory in full, using arrays of roughly 40 times its size.
    """
    prediction = apply_text_udf(
        prototypes.nearest, "lang_pred string, score double", **_CHUNK_OPTIONS
    )
    return unnest_columns(
        nest_columns(docs, nearest=prediction).select("row", "nearest.*"),
        "lang_pred",
        "score",
    )


def _encode_characters(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the alphabet (space first), each character's index in it, and each character's text index."""
    padded = [
        f" {raw.decode(errors='replace')} "
        for raw in to_bytes_list(texts.fill_null(""))
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    distinct_points = np.flatnonzero(np.bincount(code_points))
    letters = [
        character.lower()[0] if character.isalpha() else " "
        for character in map(chr, distinct_points)
    ]
    alphabet, letter_indices = np.unique(letters, return_inverse=True)
    code_lookup = np.zeros(distinct_points[-1] + 1, np.int32)
    code_lookup[distinct_points] = letter_indices

    codes = code_lookup[code_points]
    text_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), list(map(len, padded))
    )
    keep_mask = np.append(
        True,
        (codes[1:] > 0) | (codes[:-1] > 0) | (text_indices[1:] != text_indices[:-1]),
    )
    return alphabet.tolist(), codes[keep_mask], text_indices[keep_mask]


def _count_ngrams(
    codes: np.ndarray, text_indices: np.ndarray, alphabet_size: int, num_texts: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct n-grams, one per column, and sparse (n-gram, text, count) arrays sorted by n-gram."""
    num_windows = max(0, len(codes) - _NGRAM_SIZE + 1)
    keys = np.zeros(num_windows, np.int64)
    for shift in range(_NGRAM_SIZE):
        keys = keys * alphabet_size + codes[shift : shift + num_windows]
    in_same_text = (
        text_indices[:num_windows] == text_indices[len(text_indices) - num_windows :]
    )
    ngram_ids, distinct_keys = factorize(keys[in_same_text])
    flat_indices, counts = np.unique(
        ngram_ids * num_texts + text_indices[:num_windows][in_same_text],
        return_counts=True,
    )
    ngrams = np.stack(
        np.unravel_index(distinct_keys.to_numpy(), (alphabet_size,) * _NGRAM_SIZE)
    )
    return ngrams, *np.divmod(flat_indices, num_texts), counts


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize integer-valued rows, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
