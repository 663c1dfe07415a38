"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a token's unit (see ``vocabulary``) from the preceding units. A rare word without its own
unit gets a share of its suffix unit's probability, proportional to its smoothed count. This yields a normalized
distribution over all known words plus one unknown word per suffix, at a per-token cost of O(sqrt(number of units)).
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from rollbook.llm.batches import iter_chunk_slices, apply_text_udf
from rollbook.llm.log_bilinear import ContrastiveTrainer, LogBilinearModel
from rollbook.llm.vocabulary import (
    SMOOTHING,
    UNIT_DTYPE,
    WORD_UNITS,
    Vocabulary,
    build_vocabulary,
)
from rollbook.llm.words import to_binary_array, get_bytes_and_offsets

_DELTAS_SCHEMA = "block bigint, tokens bigint, change binary"
_DELTA_DTYPE = np.dtype("<f2")
_PARAMETERS_PER_BLOCK = 4096
_SCORING_CHUNK_BYTES = 3 * 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    The ``word_units`` most frequent words get their own context and target embeddings, at 128 bytes per word
    in every task; None gives embeddings to every word in the training data.

    Each epoch splits the training texts into ``portions`` shards. For each shard, tasks of about ``tokens_per_task``
    tokens train the current model independently, and their updates are averaged, weighted by token count.
    """

    word_units: int | None = WORD_UNITS
    context: int = 3
    dimensions: int = 16
    epochs: int = 1
    portions: int = 3
    tokens_per_task: int = 3_000_000
    rate: float = 0.15
    seed: int = 0


def score_documents(
    docs: DataFrame, learn_from: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on all tokens of the rows where ``learn_from`` is true, then score the full text of every row.

    Returns ``doc_id``, ``learned`` (the condition, with null as false) and the metrics from ``score_encoded``.
    Null text is treated as empty. Duplicate rows are counted and scored each time, and ids may be null. Without
    training data, all units are equally likely. Other columns are dropped; empty input gives empty output.
    Each text is processed in memory in full, using arrays of roughly 10 times its size.
    """
    flagged_df = docs.select(
        "doc_id", "text", coalesce(learn_from, lit(False)).alias("learned")
    )
    vocabulary = build_vocabulary(flagged_df.filter("learned"), config.word_units)
    encoded_df = vocabulary.encode(flagged_df, "doc_id", "learned")
    model = train(encoded_df.filter("learned"), vocabulary, config)
    return score_encoded(encoded_df, vocabulary, model, "doc_id", "learned")


def train(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig = TrainingConfig(),
) -> LogBilinearModel:
    """Fit the model to encoded texts. Rows are partitioned and sorted by a ``doc_id`` hash for reproducibility."""
    prior = vocabulary.mass / vocabulary.mass.sum()
    model = LogBilinearModel.untrained(
        prior, config.context, config.dimensions, config.seed
    )
    num_partitions = max(
        1, math.ceil(vocabulary.tokens / config.portions / config.tokens_per_task)
    )
    for step in range(config.epochs * config.portions):
        epoch, shard = divmod(step, config.portions)
        hashed_df = encoded_df.select(
            xxhash64(lit(config.seed), lit(epoch), "doc_id").alias("draw"), "units"
        )
        shard_df = hashed_df.filter(
            pmod("draw", lit(config.portions)) == shard
        ).repartition(num_partitions, "draw")
        train_fn = partial(
            _train_partition, model, config.rate / (1 + step), (config.seed, step)
        )
        deltas_df = shard_df.sortWithinPartitions("draw", "units").mapInArrow(
            train_fn, _DELTAS_SCHEMA
        )
        mean_deltas = (
            deltas_df.repartition("block")
            .mapInArrow(_average_deltas, _DELTAS_SCHEMA)
            .toArrow()
            .sort_by("block")
        )
        if mean_deltas.num_rows:
            delta = get_bytes_and_offsets(mean_deltas["change"].combine_chunks())[
                0
            ].view(_DELTA_DTYPE)
            model = model.with_parameters(
                model.parameters + delta.reshape(model.parameters.shape)
            )
    return model


def score_encoded(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    model: LogBilinearModel,
    *keep_cols: str,
) -> DataFrame:
    """Return ``keep_cols`` along with scoring metrics for each text.

    The metrics are ``n_tokens``, ``n_known`` (in-vocabulary tokens), the vocabulary's ``train_tokens``, and
    the text's log10 probability under the smoothed unigram baseline (``base_score``) and the model (``score``).
    """
    score_fn = partial(_score_units, model, np.log10(vocabulary.mass))
    unit_score = apply_text_udf(
        score_fn, "double", of="units", size=_SCORING_CHUNK_BYTES
    )
    n_tokens = (
        (octet_length("units") / UNIT_DTYPE.itemsize).cast("bigint").alias("n_tokens")
    )
    scored_df = encoded_df.select(
        *keep_cols,
        "serial",
        "n_known",
        "log_counts",
        n_tokens,
        unit_score.alias("unit_score"),
    )

    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0))
    log_total = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.size + 1))
    return scored_df.join(vocabulary.look_up_rare(encoded_df), "serial", "left").select(
        *keep_cols,
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("unit_score")).alias("score"),
    )


def _train_partition(
    model: LogBilinearModel,
    rate: float,
    seeds: tuple[int, ...],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield its parameter deltas, split into blocks for parallel averaging."""
    trainer = ContrastiveTrainer(
        model, rate, np.random.default_rng([*seeds, TaskContext.get().partitionId()])
    )
    for batch in batches:
        for chunk in iter_chunk_slices(batch["units"]):
            trainer.learn(*_unpack_units(batch["units"][chunk]))
    if trainer.tokens:
        delta = (
            (trainer.model.parameters - model.parameters).astype(_DELTA_DTYPE).ravel()
        )
        blocks = to_binary_array(
            delta,
            np.append(np.arange(0, len(delta), _PARAMETERS_PER_BLOCK), len(delta)),
        )
        token_counts = np.full(len(blocks), trainer.tokens)
        yield pa.record_batch(
            {"block": np.arange(len(blocks)), "tokens": token_counts, "change": blocks}
        )


def _average_deltas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's token-weighted mean delta. Running sums keep memory independent of the task count."""
    sums, token_counts = defaultdict(float), Counter()
    for batch in batches:
        for row in batch.to_pylist():
            sums[row["block"]] += (
                np.frombuffer(row["change"], _DELTA_DTYPE).astype(np.float64)
                * row["tokens"]
            )
            token_counts[row["block"]] += row["tokens"]
    for block, total in sums.items():
        mean = (total / token_counts[block]).astype(_DELTA_DTYPE)
        yield pa.record_batch(
            {
                "block": [block],
                "tokens": [token_counts[block]],
                "change": [mean.tobytes()],
            }
        )


def _score_units(
    model: LogBilinearModel, log_mass: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return, for each text, the sum of ``log10(probability / mass)`` over its units."""
    units, offsets = _unpack_units(texts)
    token_scores = (
        model.log_probabilities(model.histories(units, offsets), units) / math.log(10)
        - log_mass[units]
    )
    return pa.array(np.add.reduceat(token_scores, offsets[:-1]))


def _unpack_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    return data.view(UNIT_DTYPE), offsets // UNIT_DTYPE.itemsize
