from __future__ import annotations

import math
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from rollbook.llm.quality_model import (
    NUM_BUCKETS,
    OrdinalModel,
    fit_quality_model,
    grade_documents,
    loss_gradients,
)
from rollbook.llm.queries import quality_grades
from rollbook.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    are_extra_columns_preserved,
    generate_prose,
    read_parquet_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import get_data_dir, collect_dicts

RATINGS_SCHEMA = "doc_id bigint, grade int"


def reference_features(text: str) -> dict[int, float]:
    char_classes = [
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "\"'()[]-",
        "#$%&*+/<=>@\\^_`{|}~",
    ]
    class_by_byte = {
        ord(char): class_id
        for class_id, chars in enumerate(char_classes, 1)
        for char in chars
    }
    words = [word.encode() for word in split_words(text)]
    counts = Counter()
    for prev_word, word in pairwise([None, *words]):
        normalized = word.strip(string.punctuation.encode()).lower()
        shape = (
            128 * min(len(word) + 1, 12)
            + 16 * class_by_byte.get(word[0], 0)
            + 2 * class_by_byte.get(word[-1], 0)
        )
        hashes = [
            xxhash.xxh32_intdigest(normalized, 0),
            xxhash.xxh32_intdigest(normalized[:6], 1),
        ]
        counts.update(
            [*(value % NUM_BUCKETS for value in hashes), shape + (word == prev_word)]
        )
    return {bucket: math.sqrt(count / len(words)) for bucket, count in counts.items()}


def test_grades_match_reference_implementation(spark):
    model = OrdinalModel(
        np.random.default_rng(0).normal(size=NUM_BUCKETS).astype(np.float32),
        np.array([-1.0, 0.2, 0.9]),
    )
    texts = [
        *EDGE_CASE_TEXTS[3:],
        'Buy NOW!!! "now" now now, (50%) off...',
        generate_prose(2, 30_000) * 15,
    ]
    for row in collect_dicts(
        grade_documents(documents(spark, enumerate(texts)), model, min_grade=2).drop(
            "text"
        )
    ):
        features = reference_features(texts[row["doc_id"]])
        latent = sum(
            model.weights[bucket].item() * value for bucket, value in features.items()
        )
        probabilities = np.diff(
            [
                0,
                *(
                    1 / (1 + math.exp(latent - threshold))
                    for threshold in model.thresholds
                ),
                1,
            ]
        )
        expected = (probabilities @ np.arange(4), probabilities[2:].sum())
        assert (row["expected_grade"], row["tail_probability"]) == pytest.approx(
            expected, abs=1e-5
        )
        assert row["kept"] == (expected[1] >= 0.5)


def test_unmatched_ratings_do_not_affect_training_sample(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_prose(doc_id) + " spam" * (doc_id % 2 * 20))
            for doc_id in range(40)
        ],
    )
    ratings = spark.range(400_000).selectExpr(
        "id AS doc_id", "int(1 - id % 2) AS grade"
    )
    baseline, model = (
        fit_quality_model(docs, ratings_df, 2, 1000, steps=30)
        for ratings_df in (ratings.filter("doc_id < 40"), ratings)
    )
    assert (
        baseline.weights.any()
        and (baseline.weights == model.weights).all()
        and baseline.thresholds == model.thresholds
    )


def test_loss_gradients_match_finite_differences():
    latent = np.array([-1.0, 0.3, 2.0, 0.1])
    observed = np.array([0, 1, 3, 2])
    thresholds = np.array([-0.5, 0.2, 1.5])

    def loss(latent: np.ndarray, thresholds: np.ndarray) -> float:
        cdf = 1 / (1 + np.exp(latent[:, None] - [-np.inf, *thresholds, np.inf]))
        return -np.log(np.diff(cdf)[np.arange(4), observed]).sum()

    latent_grad, threshold_grad = loss_gradients(latent, observed, thresholds)
    base_loss = loss(latent, thresholds)
    numerical_grad = [
        (loss(latent + step, thresholds) - base_loss) / 1e-6
        for step in np.eye(4) * 1e-6
    ]
    assert latent_grad == pytest.approx(numerical_grad, abs=1e-4)
    numerical_grad = [
        (loss(latent, thresholds + step) - base_loss) / 1e-6
        for step in np.eye(3) * 1e-6
    ]
    assert threshold_grad == pytest.approx(numerical_grad, abs=1e-4)


def test_held_out_grades_increase_with_labelled_quality(spark):
    data_dir = get_data_dir("sf0.01")
    results = {
        row["doc_id"]: row for row in collect_dicts(quality_grades(spark, data_dir))
    }
    assert len(results) == len(read_parquet_rows(data_dir))
    toxic, low_quality, clean = by_grade = [], [], []
    for label in read_parquet_rows(data_dir, "labels"):
        if results[label["doc_id"]]["held_out"]:
            by_grade[0 if label["toxic"] else 1 + label["quality"]].append(
                results[label["doc_id"]]
            )
    means = [np.mean([row["expected_grade"] for row in rows]) for rows in by_grade]
    assert means == sorted(means)
    assert np.mean([row["kept"] for row in clean]) > 0.9
    assert np.mean([row["kept"] for row in toxic + low_quality]) < 0.25


def test_model_generalizes_to_unseen_word_forms(spark):
    texts = [
        generate_prose(doc_id)
        + f" swindle{generate_prose(doc_id, 1)}" * (doc_id % 2 * 3)
        for doc_id in range(80)
    ]
    ratings = create_local_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(80)], RATINGS_SCHEMA
    )
    model = fit_quality_model(documents(spark, enumerate(texts)), ratings, 2, steps=300)
    unseen = documents(
        spark,
        [
            (1, generate_prose(100)),
            (2, f"{generate_prose(100)} Swindling, swindlers swindled"),
        ],
    )
    assert {
        row["doc_id"]: row["kept"]
        for row in collect_dicts(grade_documents(unseen, model))
    } == {1: True, 2: False}


def test_handles_edge_case_texts_and_invalid_ratings(spark):
    texts = [
        generate_prose(doc_id) + " spam" * (doc_id % 4 * 15) for doc_id in range(40)
    ] + EDGE_CASE_TEXTS
    docs = add_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[3])]),
        "grade",
        "kept",
    )
    grades = [(doc_id, 3 - doc_id % 4) for doc_id in range(40)]
    ratings = create_local_df(
        spark,
        [*grades, (3, 3), (1, None), (2, 9), (None, 1), (999, 1), (40, 0)],
        RATINGS_SCHEMA,
    )
    model = fit_quality_model(docs, ratings, 4, steps=300)
    assert (np.diff(model.thresholds) > 0).all()

    rows = collect_dicts(grade_documents(docs, model))
    by_id = {row["doc_id"]: row for row in rows}
    assert len(rows) == len(texts) + 2 and are_extra_columns_preserved(rows)
    assert [
        round(by_id[doc_id]["expected_grade"]) for doc_id in (0, 1, 2, 3, None)
    ] == [3, 2, 1, 0, 0]
    assert [
        (by_id[doc_id]["expected_grade"], by_id[doc_id]["kept"])
        for doc_id in (40, 41, 42)
    ] == [(0, False)] * 3
    assert all(0 <= row["tail_probability"] <= 1 for row in rows)


def test_empty_training_set_gives_uniform_grade_distribution(spark):
    model = fit_quality_model(
        documents(spark, []), create_local_df(spark, [], RATINGS_SCHEMA), 3
    )
    (row,) = collect_dicts(grade_documents(documents(spark, [(1, "any text")]), model))
    assert (row["expected_grade"], row["tail_probability"]) == pytest.approx((1, 1 / 3))
    assert collect_dicts(grade_documents(documents(spark, []), model)) == []
