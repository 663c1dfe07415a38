from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from rollbook.llm.language_model import (
    TrainingConfig,
    score_documents,
    score_encoded,
    train,
)
from rollbook.llm.log_bilinear import LogBilinearModel
from rollbook.llm.queries import language_model_scores
from rollbook.llm.vocabulary import UNIT_DTYPE, build_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    is_held_out,
    generate_prose,
    read_parquet_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, collect_sorted_tuples

METRIC_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def reference_metrics(text: str | None, counts: Counter) -> tuple:
    tokens = [*split_words(text, lower=True), None]
    total = counts.total()
    base_score = sum(
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens
    )
    return pytest.approx(
        (len(tokens), sum(token in counts for token in tokens), total, base_score),
        rel=1e-9,
    )


def count_tokens(texts: list[str | None]) -> Counter:
    return Counter(
        token for text in texts for token in [*split_words(text, lower=True), None]
    )


def reference_prediction(model: LogBilinearModel, history: list[int]) -> np.ndarray:
    embeddings, _, context_matrices = model.layers
    unit_matrix_pairs = zip(
        history, np.split(context_matrices, model.context), strict=True
    )
    predicted = sum(
        (embeddings[unit] + embeddings[model.class_rows(unit)]) @ matrix
        for unit, matrix in unit_matrix_pairs
    )
    return np.append(predicted[:-1], 1)


def reference_probabilities(model: LogBilinearModel, history: list[int]) -> np.ndarray:
    """Return the probability of each unit as P(class | history) * P(unit | class, history)."""
    exp_scores = np.exp(model.layers[1] @ reference_prediction(model, history))
    classes = model.class_rows(np.arange(len(model.prior)))
    class_weights = np.bincount(classes, model.prior, len(exp_scores)) * exp_scores
    unit_weights = model.prior * exp_scores[: len(classes)]
    return (
        class_weights[classes]
        / class_weights.sum()
        * unit_weights
        / np.bincount(classes, unit_weights)[classes]
    )


@pytest.fixture
def random_model() -> LogBilinearModel:
    model = LogBilinearModel.untrained(
        np.array([0.4, 0.3, 0.2, 0.1]), context=2, dimensions=3, seed=0
    )
    return replace(
        model, parameters=np.random.default_rng(0).normal(size=model.parameters.shape)
    )


def test_probabilities_sum_to_one_and_histories_respect_document_boundaries(
    random_model,
):
    assert np.exp(
        random_model.log_probabilities(np.tile([1, 4], (4, 1)), np.arange(4))
    ).sum() == pytest.approx(1)
    histories = random_model.histories(np.array([1, 2, 0, 3, 0]), np.array([0, 3, 5]))
    assert histories.tolist() == [[4, 4], [1, 4], [2, 1], [4, 4], [3, 4]]


def test_extreme_scores_do_not_overflow(random_model):
    scaled_model = random_model.with_parameters(10 * random_model.parameters)
    probabilities = np.exp(
        scaled_model.log_probabilities(np.tile([1, 4], (4, 1)), np.arange(4))
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-2)


def test_contrastive_loss_gradient_matches_finite_differences(random_model):
    histories = np.array([[4, 4], [1, 4], [2, 1], [2, 2]])
    units = np.array([1, 2, 2, 0])
    noise = np.array([[0, 3], [2, 2]])

    def compute_loss(parameters: np.ndarray) -> float:
        model = replace(random_model, parameters=parameters)
        total = 0.0
        for history, unit, noise_samples in zip(
            histories, units, noise.repeat(2, axis=0), strict=True
        ):
            scores = model.layers[1] @ reference_prediction(model, history)
            candidates = np.append(unit, noise_samples)
            class_logits = scores[model.class_rows(candidates)] - math.log(2)
            for logits in (class_logits, class_logits + scores[candidates]):
                total += np.logaddexp(0, -logits[0]) + np.logaddexp(0, logits[1:]).sum()
        return total

    params = random_model.parameters
    gradient = np.zeros(random_model.parameters.shape)
    numerical_gradient = [
        (compute_loss(params + step.reshape(params.shape)) - compute_loss(params))
        / 1e-6
        for step in np.eye(params.size) * 1e-6
    ]
    row_indices, row_gradients = random_model.contrast_gradient(histories, units, noise)
    gradient[row_indices] = row_gradients
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-3)


@pytest.mark.parametrize("word_units", [20, None])
def test_trained_model_score_is_sum_of_token_log_probabilities(spark, word_units):
    long_word = "frequent" * 9
    texts = [f"{generate_prose(seed, 60)} {long_word}" for seed in range(30)]
    counts = count_tokens(texts)
    eval_texts = [texts[0], "never SEEN ba", None]
    vocabulary = build_vocabulary(
        documents(spark, enumerate(texts)), word_units, max_common_words=500
    )
    model = train(
        vocabulary.encode(documents(spark, enumerate(texts)), "doc_id"),
        vocabulary,
        TrainingConfig(portions=1),
    )
    dedicated_unit_words = vocabulary.lexicon.words.to_pylist()[
        : vocabulary.lexicon.word_units
    ]
    assert long_word in dedicated_unit_words and len(dedicated_unit_words) == (
        word_units or len(counts) - 1
    )

    def reference_score(text: str | None) -> float:
        units = np.frombuffer(
            vocabulary.lexicon.encode(pa.array([text or ""]))[0]["units"].as_py(),
            UNIT_DTYPE,
        )
        history = [len(model.prior)] * model.context
        total = 0.0
        for token, unit in zip(
            [*split_words(text, lower=True), None], units, strict=True
        ):
            token_prob_given_unit = (counts[token] + 0.5) / vocabulary.mass[unit]
            total += math.log10(
                reference_probabilities(model, history)[unit] * token_prob_given_unit
            )
            history = [unit, *history[:-1]]
        return total

    scores_df = score_encoded(
        vocabulary.encode(documents(spark, enumerate(eval_texts)), "doc_id"),
        vocabulary,
        model,
        "doc_id",
    )
    assert [row[-1] for row in collect_sorted_tuples(scores_df)] == pytest.approx(
        list(map(reference_score, eval_texts)), rel=1e-5
    )


def test_language_model_scores_query_matches_reference_and_beats_unigram_baseline(
    spark, tables
):
    texts = {doc["doc_id"]: doc["text"] for doc in read_parquet_rows(tables)}
    counts = count_tokens(
        [text for doc_id, text in texts.items() if not is_held_out(doc_id, 5)]
    )
    rows = collect_dicts(language_model_scores(spark, tables))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: is_held_out(doc_id, 5) for doc_id in texts
    }
    assert all(
        tuple(map(row.get, METRIC_COLUMNS))
        == reference_metrics(texts[row["doc_id"]], counts)
        for row in rows
    )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_learns_word_order_across_tasks(spark):
    phrases = ["the cat sat down", "a dog ran off", "my bird flew away"]
    texts = [
        " ".join(random.Random(seed).choices(phrases, k=200)) for seed in range(120)
    ]
    shuffled_text = " ".join(random.Random(0).sample(texts[0].split(), 800))
    docs_df = documents(spark, [*enumerate(texts), (-1, shuffled_text)])
    scores_df = score_documents(
        docs_df, col("doc_id") > 0, TrainingConfig(tokens_per_task=16_000)
    )
    shuffled_row, original_row = collect_sorted_tuples(
        scores_df.filter("doc_id <= 0").select("doc_id", "base_score", "score")
    )
    assert shuffled_row[1] == pytest.approx(original_row[1])
    assert shuffled_row[2] < shuffled_row[1] and original_row[2] > 0.2 * original_row[1]


def test_edge_case_metrics_match_for_joined_and_in_memory_vocabulary(spark, as_if_huge):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "never seen one")]
    docs_df = add_conflicting_columns(documents(spark, rows), "units", "learned")
    counts = count_tokens([text for _, text in rows[:-1]])
    scores = collect_sorted_tuples(
        score_documents(docs_df, col("doc_id") >= 0).select(
            "doc_id", *METRIC_COLUMNS, "score"
        )
    )
    assert len(scores) == len(rows)
    assert all(
        row[1:-1] == reference_metrics(dict(rows)[row[0]], counts)
        and -math.inf < row[-1] < 0
        for row in scores
    )

    vocabulary = build_vocabulary(docs_df.filter("doc_id >= 0"), max_common_words=100)
    assert len(vocabulary.lexicon.words) < 100 < vocabulary.size
    assert vocabulary.mass.sum() == counts.total() + 0.5 * (len(counts) + 256)
    encoded_df = vocabulary.encode(docs_df, "doc_id")
    joined_scores_df = score_encoded(
        encoded_df,
        vocabulary,
        train(encoded_df, vocabulary, TrainingConfig(epochs=0)),
        "doc_id",
    )
    assert collect_sorted_tuples(joined_scores_df.drop("score")) == [
        pytest.approx(row[:-1]) for row in scores
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = collect_dicts(
        score_documents(
            documents(spark, [(1, "two words")]), lit(False), TrainingConfig(portions=1)
        )
    )
    assert tuple(map(row.get, METRIC_COLUMNS)) == (3, 0, 0, pytest.approx(0))
    assert row["score"] == pytest.approx(-3 * math.log10(257))
    assert (
        collect_dicts(
            score_documents(documents(spark, []), lit(True), TrainingConfig(portions=1))
        )
        == []
    )
