"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping heuristics vote on every document. Expectation-maximisation estimates each heuristic's
accuracy from their agreement, which turns the votes into a probability that the document is good.
These soft labels train a linear scorer on hashed features, which generalises to documents where
the heuristics disagree or abstain.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplewatch.llm.boosting import sigmoid
from staplewatch.llm.columns import bounded_sample, whole_text
from staplewatch.llm.labellers import (
    LABELLERS,
    apply_labellers,
    flag_repeated_words,
    compute_word_shapes,
)
from staplewatch.llm.words import (
    TokenizedTexts,
    hash_strings,
    iter_batch_slices,
    mix_hashes,
    split_words,
)
from staplewatch.llm.worker_memory import release_memory, with_memory_release

FEATURE_BITS = 12
# Added to the word count when normalising features, so that very short texts carry little evidence.
SMOOTHING_WORDS = 10

# Prior accuracy of each labeller, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 20

TRAINING_STEPS = 600
BATCH_ROWS = 128
LEARNING_RATE = 30.0


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of votes (1 = good, -1 = bad, 0 = abstain)."""
        return sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear scorer trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""
        weights, bias = self.weights, self.bias

        def score_batch(texts: pa.Array) -> np.ndarray:
            words = split_words(texts)
            weight_sums = words.per_text(weights[_hash_features(words)].sum(axis=0))
            return sigmoid(bias + weight_sums / (words.counts + SMOOTHING_WORDS)) * (
                words.counts > 0
            )

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [
                    score_batch(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts)
                ]
            )
            release_memory()
            return pa.array(scores)

        return quality_score(whole_text(text))


def fit_quality_model(docs: DataFrame, sample_size: int = 8000) -> QualityModel:
    """Fit a quality model on a corpus with ``doc_id`` and ``text`` columns.

    The label model is fitted on the votes for all documents, and the scorer on at most
    ``sample_size`` documents. Texts without words are ignored, and duplicate rows count once per
    occurrence. A model fitted on an empty corpus accepts any text that has words.
    """
    docs = docs.select("doc_id", whole_text("text").alias("text"))
    # Safe to collect: one row per vote pattern, so at most 3 ** len(LABELLERS) rows.
    pattern_counts = (
        docs.select("text")
        .mapInArrow(
            with_memory_release(_count_vote_patterns), "votes array<tinyint>, n long"
        )
        .groupBy("votes")
        .agg(F.sum("n").alias("n"))
    )
    pattern_counts = sorted(pattern_counts.collect())
    votes = np.array([row.votes for row in pattern_counts]).reshape(-1, len(LABELLERS))
    counts = np.array([row.n for row in pattern_counts])
    label_model = fit_label_model(votes, counts)

    non_blank_docs = docs.filter(F.col("text").rlike(r"\S"))
    sample = bounded_sample(
        non_blank_docs, int(counts.sum()), sample_size, "doc_id", "text"
    )
    schema = "votes array<tinyint>, features array<smallint>, shares array<float>"
    return _fit_scorer(
        sample.mapInArrow(with_memory_release(_build_training_rows), schema).toArrow(),
        label_model,
    )


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``quality_score`` and ``keep`` columns.

    By default the model is fitted on ``docs``. The threshold is inclusive. A null or blank text
    scores 0. Identical texts get the same score regardless of other columns.
    """
    scored = docs.withColumn(
        "quality_score", (model or fit_quality_model(docs)).score()
    )
    return scored.withColumn("keep", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`classify_quality` would keep, without adding columns."""
    return docs.filter((model or fit_quality_model(docs)).score() >= threshold)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on vote patterns weighted by their document counts."""
    model = LabelModel(PRIOR_ACCURACY, np.full(votes.shape[1], PRIOR_ACCURACY))
    while True:
        expected_good = counts * model.posterior(votes)
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        prior = PRIOR_ACCURACY * PRIOR_VOTES
        accuracies = (expected_correct + prior) / (counts @ (votes != 0) + PRIOR_VOTES)
        # Clamp accuracies to at least chance level so that the good and bad labels cannot flip.
        updated = LabelModel(
            (expected_good.sum() + prior) / (counts.sum() + PRIOR_VOTES),
            np.maximum(accuracies, 0.5),
        )
        accuracy_delta = np.abs(updated.accuracies - model.accuracies).max()
        if max(accuracy_delta, abs(updated.good_share - model.good_share)) < 1e-8:
            return updated
        model = updated


def _logit(probability):
    return np.log(probability / (1 - probability))


def _hash_features(words: TokenizedTexts) -> np.ndarray:
    """Return three hashed feature indices per word: lowercase form, shape and repetition flag."""
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
    shape_hashes = mix_hashes(
        compute_word_shapes(words.vocabulary).astype(np.uint64) + 1
    )
    repeat_hashes = mix_hashes(np.arange(3, dtype=np.uint64) + (1 << 20))
    hashes = np.stack(
        [
            word_hashes[words.codes],
            shape_hashes[words.codes],
            repeat_hashes[flag_repeated_words(words)],
        ]
    )
    return (hashes >> (64 - FEATURE_BITS)).astype(np.int16)


def _count_vote_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            words = split_words(batch["text"][batch_slice])
            votes, counts = np.unique(
                apply_labellers(words)[words.counts > 0], axis=0, return_counts=True
            )
            yield pa.record_batch(
                {"votes": pa.array(list(votes), pa.list_(pa.int8())), "n": counts}
            )


def _build_training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            words = split_words(batch["text"][batch_slice])
            packed_keys = words.owners << FEATURE_BITS | _hash_features(words)
            packed_keys, counts = np.unique(packed_keys, return_counts=True)
            text_idx, feature_idx = np.divmod(packed_keys, 1 << FEATURE_BITS)
            offsets = np.searchsorted(text_idx, np.arange(len(words.starts))).astype(
                np.int32
            )
            frequencies = counts / (words.counts + SMOOTHING_WORDS)[text_idx]
            yield pa.record_batch(
                {
                    "votes": pa.array(
                        list(apply_labellers(words)), pa.list_(pa.int8())
                    ),
                    "features": pa.ListArray.from_arrays(
                        offsets, feature_idx.astype(np.int16)
                    ),
                    "shares": pa.ListArray.from_arrays(
                        offsets, frequencies.astype(np.float32)
                    ),
                }
            )


def _fit_scorer(sample: pa.Table, label_model: LabelModel) -> QualityModel:
    """Fit a logistic regression to the posterior labels with mini-batch gradient descent.

    The bias is fixed at the prior, so only a text's own features can cause it to be rejected.
    """
    batches = [
        (
            label_model.posterior(np.array(batch["votes"].to_pylist())),
            np.repeat(np.arange(len(batch)), batch["features"].value_lengths()),
            batch["features"].flatten().to_numpy(),
            batch["shares"].flatten().to_numpy(),
        )
        for batch in sample.combine_chunks().to_batches(BATCH_ROWS)
        if len(batch)
    ]
    weights = np.zeros(1 << FEATURE_BITS)
    bias = float(_logit(PRIOR_ACCURACY))
    for step in range(TRAINING_STEPS if batches else 0):
        target, row_idx, feature_idx, frequencies = batches[step % len(batches)]
        error = (
            sigmoid(bias + np.bincount(row_idx, weights[feature_idx] * frequencies))
            - target
        )
        gradient = np.bincount(
            feature_idx, error[row_idx] * frequencies, len(weights)
        ) / len(batches[0][0])
        weights -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * gradient
    return QualityModel(label_model, weights, bias)
