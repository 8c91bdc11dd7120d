"""Tests for the language and quality classifiers: held-out accuracy, numerics and edge cases. All texts are synthetic."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from scorefold.llm import jobs
from scorefold.llm.language_id import (
    fit_temperature,
    fit_ftrl,
    identify_languages,
    train_language_model,
)
from scorefold.llm.quality_classifier import (
    FactorisationMachine,
    fit_factorisation_machine,
    score_quality,
    train_quality_model,
)
from scorefold.operators.relational import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_sentence,
    collect_records,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}
LABELLED_TEXT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


def make_factorisation_machine(num_features, scale):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, scale, num_features)
    factors = rng.normal(0, scale, (num_features, 4))
    return FactorisationMachine(
        (), np.zeros(0), np.ones(0), np.zeros(1), weights, factors
    )


def test_language_model_is_accurate_and_calibrated_on_held_out_documents(
    spark, corpus_dir, corpus
):
    predictions = collect_by_id(jobs.predict_languages(spark, corpus_dir))
    labels = dict(corpus.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = [row for row in predictions.values() if row["held_out"]]
    accuracy = np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out])
    assert (
        predictions.keys() == labels.keys()
        and 0.15 < len(held_out) / len(predictions) < 0.25
    )
    assert accuracy > 0.98
    assert np.mean([row["score"] for row in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_learns_rare_language_from_capped_sample_with_edge_case_rows(spark):
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 2
    rows = [
        (doc_id, generate_sentence(doc_id, 30, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        rows[-1],
        (900, None, "xx"),
        (901, "123", "xx"),
        (902, "text", None),
        (None, "text", "xx"),
    ]
    model = train_language_model(
        with_conflicting_columns(
            create_small_df(spark, rows, LABELLED_TEXT_SCHEMA), "label"
        ),
        max_examples=40,
    )
    assert model.languages == list(ALPHABETS)

    texts = [
        *(generate_sentence(-1, 80_000, alphabet) for alphabet in ALPHABETS.values()),
        "12 ½ -- 🙂",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "score", "guess"
    )
    predictions = sorted(
        collect_records(identify_languages(docs_df.union(docs_df), model)),
        key=lambda row: row["doc_id"],
    )
    assert predictions[::2] == predictions[1::2]
    assert [row["lang_pred"] for row in predictions[:14:2]] == [
        *ALPHABETS,
        "und",
        "und",
        "und",
        "und",
    ]
    assert all(
        row["lang_pred"] in ALPHABETS and 1 / 3 <= row["score"] <= 1
        for row in predictions[14:]
    )
    assert not collect_records(identify_languages(docs_df.limit(0), model))


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "only", "aa")], ("aa", 1.0))]
)
def test_language_model_handles_empty_or_single_language_training_set(
    spark, rows, expected
):
    model = train_language_model(create_small_df(spark, rows, LABELLED_TEXT_SCHEMA))
    (row,) = collect_records(
        identify_languages(make_documents_df(spark, ["words"]), model)
    )
    assert (row["lang_pred"], row["score"]) == expected


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = random.Random(0)
    labels = np.arange(2_000) % 2
    vectors = [
        (np.array([label, rng.randrange(2, 500)]), np.ones(2)) for label in labels
    ]
    weights = fit_ftrl(vectors, labels, l1=2.0, l2=0.1)
    assert (
        np.flatnonzero(weights.any(axis=1)).tolist()
        == weights[:2].argmax(axis=1).tolist()
        == [0, 1]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_quality_model_has_high_per_class_recall_on_held_out_documents(
    spark, corpus_dir, corpus, corpus_texts
):
    predictions = collect_by_id(jobs.predict_quality(spark, corpus_dir))
    labels = corpus.sql("SELECT doc_id, quality FROM labels").fetchall()
    assert predictions.keys() == corpus_texts.keys()
    for quality in (0, 1):
        held_out = [
            predictions[doc_id]
            for doc_id, label in labels
            if label == quality and predictions[doc_id]["held_out"]
        ]
        assert np.mean([row["predicted"] == quality for row in held_out]) > 0.93


def test_linear_time_score_matches_brute_force_pairwise_sum():
    model = make_factorisation_machine(20, 0.5)
    indices = np.array([1, 4, 5, 11, 19])
    values = np.array([0.5, -1.0, 2.0, 0.1, 1.0])
    pairs = combinations(zip(model.factors[indices], values), 2)
    logit = model.weights[indices] @ values + sum(
        left @ right * x * y for (left, x), (right, y) in pairs
    )
    assert model.probability(indices, values) == pytest.approx(
        1 / (1 + math.exp(-logit))
    )


def test_factorisation_machine_learns_xor_from_feature_interactions():
    vectors = [
        (np.array(pair), np.ones(2)) for pair in ([0, 2], [0, 3], [1, 2], [1, 3])
    ]
    model = make_factorisation_machine(4, 0.01)
    fit_factorisation_machine(model, vectors, [1, 0, 0, 1], l2=1e-3)
    assert [model.probability(*vector) for vector in vectors] == pytest.approx(
        [1, 0, 0, 1], abs=0.1
    )


def test_quality_model_learns_from_metadata_with_edge_case_rows(spark):
    rows = [
        (doc_id, generate_sentence(doc_id // 2), "spam" if doc_id % 2 else "press", 5.0)
        for doc_id in range(200)
    ]
    rows += [
        (900, text, None, math.nan)
        for text in [*EDGE_CASE_TEXTS, generate_sentence(1, 100_000)]
    ] + [rows[0], (None, "", "", None)]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, origin string, size double"
    )
    docs_df = with_conflicting_columns(docs_df, "score", "facts", "label")
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(120)),
        (0, 1),
        (130, None),
        (131, 7),
        (None, 1),
        (555, 0),
    ]
    model = train_quality_model(
        docs_df,
        create_small_df(spark, labels, LABEL_SCHEMA),
        metadata=["origin", "size"],
        max_examples=100,
    )
    predictions = collect_records(score_quality(docs_df, model))
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 and row["facts"] == "extra" for row in predictions
    )
    assert all(
        row["predicted"] == (row["origin"] == "press")
        for row in predictions
        if row["origin"]
    )
    assert not collect_records(score_quality(docs_df.limit(0), model))


def test_quality_model_without_labels_scores_half_and_predicts_positive(spark):
    docs_df = make_documents_df(spark, [None, generate_sentence(1)])
    predictions = collect_records(
        score_quality(
            docs_df,
            train_quality_model(docs_df, create_small_df(spark, [], LABEL_SCHEMA)),
        )
    )
    assert [(row["score"], row["predicted"]) for row in predictions] == [(0.5, 1)] * 2
