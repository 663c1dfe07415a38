"""A quality classifier: ordinal cumulative-link regression on hashed text features.

All grades share one weight vector, which gives each text a ``latent`` quality score. Ordered thresholds map that
score to grades: ``P(grade >= g) = sigmoid(latent - threshold[g - 1])``.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, when, xxhash64

from rollbook.llm.batches import struct_array, apply_text_udf
from rollbook.llm.rows import unnest_columns, nest_columns
from rollbook.llm.words import WordBuffer, to_bytes_list, factorize
from rollbook.session import create_local_df

NUM_BUCKETS = 2**20

_MODEL_SCHEMA = "buckets array<bigint>, weights array<float>, thresholds array<double>"
_FEATURES_SCHEMA = "array<struct<bucket: int, value: float>>"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_MAX_SHAPE_LENGTH = 12
_STEM_BYTES = 6

_BATCH_SIZE = 64
_WEIGHT_LEARNING_RATE = 30.0
_THRESHOLD_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class OrdinalModel:
    """Model parameters: one weight per hash bucket and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def latent(self, texts: pa.Array) -> pa.Array:
        row_indices, buckets, values = _to_coo_arrays(extract_hashed_features(texts))
        return pa.array(
            np.bincount(row_indices, self.weights[buckets] * values, len(texts)),
            pa.float64(),
        )


def save_model(spark: SparkSession, model: OrdinalModel, path: str) -> None:
    """Write the thresholds and non-zero weights as Parquet. ``path`` must not already exist."""
    buckets = np.flatnonzero(model.weights)
    create_local_df(
        spark, [(buckets, model.weights[buckets], model.thresholds)], _MODEL_SCHEMA
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> OrdinalModel:
    model_row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    weights = np.zeros(NUM_BUCKETS, np.float32)
    weights[model_row.buckets] = model_row.weights
    return OrdinalModel(weights, np.array(model_row.thresholds))


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    grades: int,
    max_examples: int = 16_000,
    steps: int = 1000,
    l1_penalty: float = 2.0,
    seed: int = 0,
) -> OrdinalModel:
    """Train a model on ``labels_df``, which maps each ``doc_id`` to a ``grade`` from 0 to ``grades - 1``.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Features are extracted
    on the executors and collected to the driver, where the model is trained for ``steps`` mini-batches.
    ``l1_penalty`` is the regularisation strength that keeps uninformative words at weight 0.

    Labels with a null or out-of-range grade, or with no matching document, are ignored. Duplicate labels
    and documents are deduplicated by ``doc_id``, keeping the lowest grade. With no training examples,
    the model predicts a uniform distribution over the grades for every text.
    """
    if grades < 2:
        raise ValueError("there must be at least two grades")
    valid_labels_df = (
        labels_df.filter(col("grade").between(0, grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_labels_df = valid_labels_df.join(
        docs_df.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels_df = matched_labels_df.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    labelled_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("doc_id", "grade").agg(
        F.min("text").alias("text")
    )
    features_df = deduplicated_df.select(
        "doc_id",
        "grade",
        apply_text_udf(extract_hashed_features, _FEATURES_SCHEMA).alias("features"),
    )
    examples = features_df.toArrow().sort_by("doc_id")
    labels = examples["grade"].to_numpy().astype(np.int64)
    return _train_ordinal_model(
        examples["features"].combine_chunks(), labels, grades, steps, l1_penalty, seed
    )


def grade_documents(
    docs_df: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and a ``kept`` flag.

    ``min_grade`` defaults to the highest grade, and ``kept`` is true when the tail probability is at
    least ``min_probability``. Texts are not truncated. A text that is null or has no words gets the
    lowest grade with probability 1. Existing columns with these three names are overwritten, and the
    row count is unchanged. A task loads each text fully into memory, along with arrays of roughly
    20 times its size.
    """
    min_grade = len(model.thresholds) if min_grade is None else min_grade
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}")
    scored_df = nest_columns(
        docs_df,
        latent=apply_text_udf(model.latent, "double"),
        worded=col("text").rlike(r"\S"),
    )
    tail_probs = [
        when(col("worded"), 1 / (1 + exp(threshold - col("latent")))).otherwise(0.0)
        for threshold in model.thresholds.tolist()
    ]
    tail_prob = tail_probs[min_grade - 1]
    return unnest_columns(
        scored_df,
        expected_grade=sum(tail_probs),
        tail_probability=tail_prob,
        kept=tail_prob >= min_probability,
    )


def extract_hashed_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's hashed word, stem and shape features, weighted by the square root of relative frequency.

    Words are normalised by lowercasing ASCII letters and trimming punctuation. The shape captures what
    normalisation removes: the character classes of the first and last characters, plus the word length
    and whether the word repeats the previous one. The stem is a fixed-length byte prefix, which lets
    weights generalise to inflections and compounds that are absent from the training data.
    """
    words = WordBuffer.of(texts)
    text_indices, (word_ids, vocabulary) = words.owners, factorize(words.strings())
    normalized = pc.ascii_lower(pc.ascii_trim(vocabulary, string.punctuation)).cast(
        pa.binary()
    )
    word_buckets = _hash_to_buckets(normalized, seed=0)
    stem_buckets = _hash_to_buckets(pc.binary_slice(normalized, 0, _STEM_BYTES), seed=1)

    class_by_byte = np.zeros(256, np.int64)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_by_byte[list(characters.encode())] = class_id
    first_class = class_by_byte[words.data[words.starts[:-1]]]
    last_class = class_by_byte[words.data[words.starts[1:] - 2]]
    repeats_previous = (
        np.diff(text_indices * len(vocabulary) + word_ids, prepend=-1) == 0
    )
    shapes = (
        np.minimum(np.diff(words.starts), _MAX_SHAPE_LENGTH) << 7
        | first_class << 4
        | last_class << 1
        | repeats_previous
    )

    keys = text_indices * NUM_BUCKETS + np.stack(
        [word_buckets[word_ids], stem_buckets[word_ids], shapes]
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    row_indices, buckets = np.divmod(unique_keys, NUM_BUCKETS)
    values = np.sqrt(counts / words.counts[row_indices], dtype=np.float32)
    entries = struct_array(bucket=buckets.astype(np.int32), value=values)
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(np.int32),
        entries,
    )


def loss_gradients(
    latent: np.ndarray, labels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the latent scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[labels], edges[labels + 1]
    lower_cdf, upper_cdf = (
        0.5 + 0.5 * np.tanh((edge - latent) / 2) for edge in (lower, upper)
    )
    # This term grows without bound as two thresholds converge, which keeps them separated.
    barrier_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    edge_grad = np.bincount(labels, lower_cdf + barrier_term, len(edges))
    edge_grad += np.bincount(labels + 1, upper_cdf - 1 - barrier_term, len(edges))
    return 1 - lower_cdf - upper_cdf, edge_grad[1:-1]


def _train_ordinal_model(
    features: pa.ListArray,
    labels: np.ndarray,
    grades: int,
    steps: int,
    l1_penalty: float,
    seed: int,
) -> OrdinalModel:
    """Fit the weights with L1-regularised adaptive dual averaging and the thresholds with AdaGrad.

    The thresholds are parameterised as the first threshold followed by log gaps, which keeps them ordered.
    """
    cumulative_priors = np.cumsum(np.bincount(labels, minlength=grades) + 1)[:-1] / (
        len(labels) + grades
    )
    thresholds = np.log(cumulative_priors / (1 - cumulative_priors))
    spacing = np.append(thresholds[0], np.log(np.diff(thresholds)))
    spacing_grad_sq_sums = np.ones(grades - 1)
    grad_sums = np.zeros(NUM_BUCKETS)
    grad_sq_sums = np.ones(NUM_BUCKETS)

    def compute_weights(buckets: np.ndarray | slice) -> np.ndarray:
        return (
            _WEIGHT_LEARNING_RATE
            * (grad_sums[buckets].clip(-l1_penalty, l1_penalty) - grad_sums[buckets])
            / np.sqrt(grad_sq_sums[buckets])
        )

    rng = np.random.default_rng(seed)
    for _ in range(steps if len(labels) else 0):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        row_indices, buckets, values = _to_coo_arrays(features.take(batch))
        bucket_indices, active_buckets = factorize(buckets)
        active_buckets = active_buckets.to_numpy()
        latent = np.bincount(
            row_indices,
            compute_weights(active_buckets)[bucket_indices] * values,
            len(batch),
        )
        latent_grad, threshold_grad = loss_gradients(latent, labels[batch], thresholds)

        weight_grad = np.bincount(bucket_indices, latent_grad[row_indices] * values)
        grad_sums[active_buckets] += weight_grad
        grad_sq_sums[active_buckets] += weight_grad**2

        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        spacing_grad_sq_sums += spacing_grad**2
        spacing -= (
            _THRESHOLD_LEARNING_RATE * spacing_grad / np.sqrt(spacing_grad_sq_sums)
        )
        thresholds = np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))
    return OrdinalModel(compute_weights(slice(None)).astype(np.float32), thresholds)


def _hash_to_buckets(values: pa.Array, seed: int) -> np.ndarray:
    hashes = (xxhash.xxh32_intdigest(value, seed) for value in to_bytes_list(values))
    return np.fromiter(hashes, np.int64, len(values)) % NUM_BUCKETS


def _to_coo_arrays(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    buckets, values = features.flatten().flatten()
    return (
        pc.list_parent_indices(features).to_numpy(),
        buckets.to_numpy(),
        values.to_numpy(),
    )
