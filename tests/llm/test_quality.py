"""Tests for the weakly supervised quality classifier: labeller accuracies and held-out labels."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from staplewatch.llm import jobs
from staplewatch.llm.labellers import LABELLERS, apply_labellers
from staplewatch.llm.quality import classify_quality, fit_label_model, fit_quality_model
from staplewatch.llm.words import split_words
from tests.llm.support import make_documents_df, generate_prose
from tests.support import read_table_rows


def generate_corrupted_text(seed: int) -> str:
    """Generate text with one of five deliberate corruptions, selected by the seed."""
    words = generate_prose(f"junk {seed}").split()
    return [
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join([words[1]] * 90),
        " ".join(str(seed * i % 9973) for i in range(90)),
    ][seed % 5]


def test_label_model_recovers_accuracies_of_simulated_labellers():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.allclose(
        [model.good_share, *model.accuracies], [0.7, *accuracies], atol=0.02
    )


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    predictions = dict(
        jobs.quality_classifier(spark, data_dir).select("doc_id", "keep").collect()
    )
    predictions_by_label = {0: [], 1: []}
    for row in read_table_rows(data_dir, "labels"):
        predictions_by_label[row["quality"]].append(predictions[row["doc_id"]])
    assert (
        np.mean(predictions_by_label[1]) >= 0.99
        and np.mean(predictions_by_label[0]) <= 0.1
    )


def test_model_trained_on_small_sample_classifies_unseen_documents(spark):
    def make_corpus(doc_ids):
        return make_documents_df(
            spark,
            [
                (n, generate_corrupted_text(n) if n % 6 == 0 else generate_prose(n))
                for n in doc_ids
            ],
        )

    model = fit_quality_model(make_corpus(range(900)), sample_size=300)
    predictions = (
        classify_quality(make_corpus(range(1000, 1300)), model)
        .select("doc_id", "keep")
        .collect()
    )
    assert [doc_id for doc_id, keep in predictions if keep == (doc_id % 6 == 0)] == []


@pytest.mark.parametrize("period", [11, 30, 5000])
def test_repetition_labeller_flags_only_repeated_passages_of_any_length(period):
    # The repeated passage is synthetic.
    passage = generate_prose("looped", period)
    votes = apply_labellers(
        split_words(pa.array([" ".join([passage] * 20), passage, ""]))
    )
    assert votes[:, list(LABELLERS).index("repetition")].tolist() == [-1, 0, 0]


def test_drops_documents_of_repeated_sentences(spark):
    # The repeated passages are synthetic.
    rows = [
        (n, generate_prose(n) if n % 6 else " ".join([generate_prose(n, 30)] * 20))
        for n in range(600)
    ]
    dropped = (
        classify_quality(make_documents_df(spark, rows))
        .filter("NOT keep")
        .select("doc_id")
    )
    assert sorted(row.doc_id for row in dropped.collect()) == list(range(0, 600, 6))


def test_drops_only_null_and_blank_texts_from_clean_corpus(spark):
    rows = [(n, generate_prose(n, 5 + n)) for n in range(150)]
    rows += [
        rows[9],
        (None, generate_prose("long", 200_000)),
        (200, "Yes."),
        (-1, None),
        (-2, " \n"),
    ]
    predictions = classify_quality(make_documents_df(spark, rows)).select(
        "doc_id", "keep", "quality_score"
    )
    assert predictions.count() == len(rows)
    assert sorted(predictions.filter("NOT keep").collect()) == [
        (-2, False, 0),
        (-1, False, 0),
    ]


def test_model_trained_on_blank_corpus_keeps_documents(spark):
    assert classify_quality(make_documents_df(spark, [])).collect() == []
    model = fit_quality_model(make_documents_df(spark, [(1, None), (2, "")]))
    assert (
        classify_quality(make_documents_df(spark, [(1, generate_prose(1))]), model)
        .first()
        .keep
    )
