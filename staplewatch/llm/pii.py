"""Detect and redact personally identifiable information (PII).

High-recall generators produce candidate spans, which may overlap. Validated spans, such as a card
number with a correct check digit, are marked certain and always accepted. Boosted trees score the
rest by format and context, and calibrated thresholds filter them. Detection runs as a single SQL
expression per text.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.workspace import checkpoint_rows
from staplewatch.llm.boosting import BoostedTrees, fit_boosted_trees, sigmoid
from staplewatch.llm.columns import bounded_sample, deterministic_uniform, whole_text
from staplewatch.llm.pii_candidates import (
    FEATURES,
    PII_KINDS,
    candidates_sql,
    code_points_sql,
    let_sql,
    prefix_scan_sql,
    substring_sql,
)

CALIBRATION_FRACTION = 0.3
CALIBRATION_STEPS = 2000
UNREACHABLE_THRESHOLD = 2.0

_TEXT_SQL = "coalesce(make_valid_utf8(text), '')"


@dataclass(frozen=True)
class Redactor:
    """Boosted trees, their Platt scaling coefficients, and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def fit_redactor(
    labelled_docs: DataFrame, precision: float = 0.95, sample_size: int = 20_000
) -> Redactor:
    """Fit on ``text`` and its ground-truth ``spans``, an array of ``kind``, ``start`` and ``end``.

    At most ``sample_size`` candidates are used. Candidates from a subset of texts are held out to
    calibrate the probabilities and to find, per kind, the lowest threshold of at least 0.5 that
    reaches ``precision``. If no threshold does, only certain spans of that kind are detected.
    """
    match_sql = "s -> s.kind = kind AND s.start = start AND s.end = end"
    candidates = checkpoint_rows(
        labelled_docs.select(whole_text("text").alias("text"), "spans")
        .select(
            deterministic_uniform("text").alias("lot"),
            "spans",
            F.inline_outer(F.expr(candidates_sql("text"))),
        )
        .filter("NOT certain")
        .selectExpr(
            "lot",
            "start",
            "kind",
            "features",
            f"exists(spans, {match_sql}) <=> true AS y",
        )
    )
    rows = bounded_sample(
        candidates, candidates.count(), sample_size, "lot", "start", "kind"
    ).collect()
    features = np.array([row.features for row in rows]).reshape(-1, len(FEATURES))
    labels = np.array([row.y for row in rows], float)
    held_out = np.array([row.lot < CALIBRATION_FRACTION for row in rows], bool)
    trees = fit_boosted_trees(features[~held_out], labels[~held_out])

    margins, labels = trees.margin(features[held_out]), labels[held_out]
    kinds = np.array([row.kind for row in rows], str)[held_out]
    slope, intercept = _fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in PII_KINDS
    }
    return Redactor(trees, slope, intercept, thresholds)


def detect_pii(docs: DataFrame, redactor: Redactor) -> DataFrame:
    """Add or replace a ``spans`` column with the PII detected in each row's full ``text``.

    Each span has ``start`` and ``end`` (in code points, end exclusive), ``kind``, ``certain`` and
    ``probability``. Spans are sorted by start. Certain spans may overlap each other. Any other span
    is dropped if a longer span contains it, or a certain or more probable span has the same range.
    A null or empty text has no spans. Rows are scored independently, so duplicate rows get
    identical results.
    """
    margin_sql = redactor.trees.margin_sql(
        [f"c.features[{index}]" for index in range(len(FEATURES))]
    )
    probability_sql = f"1 / (1 + exp(-({redactor.slope!r}D * {margin_sql} + {redactor.intercept!r}D)))"
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {p!r}D" for kind, p in redactor.thresholds.items()
    )
    # The leading struct fields sort each span after every span that makes it redundant.
    scored_sql = (
        f"transform({let_sql('whole', _TEXT_SQL, candidates_sql('whole'))}, c -> struct(c.start AS start,"
        f" -c.end AS back, NOT c.certain AS guessed, -if(c.certain, 1, {probability_sql}) AS doubt,"
        " c.kind AS kind))"
    )
    accepted_sql = f"filter({scored_sql}, s -> NOT s.guessed OR -s.doubt >= CASE s.kind {threshold_cases} END)"
    deduplicated_sql = let_sql(
        "reach",
        prefix_scan_sql("transform(likely, s -> -s.back)", "greatest(own, earlier)"),
        "filter(likely, (s, n) -> NOT s.guessed OR -s.back > coalesce(get(reach, n - 1), 0))",
    )
    spans_sql = (
        f"transform({let_sql('likely', f'sort_array({accepted_sql})', deduplicated_sql)}, s -> struct(s.start AS start,"
        " -s.back AS end, s.kind AS kind, NOT s.guessed AS certain, -s.doubt AS probability))"
    )
    return docs.withColumn("spans", F.expr(spans_sql))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of the detected ``spans`` in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. A text without spans is unchanged.
    """
    prev_end_sql = "coalesce(get(reach, n - 1), 0)"
    segment_sql = f"{substring_sql('wide', prev_end_sql, 's.start')} || '[' || upper(s.kind) || ']'"
    joined_sql = f"array_join(transform(spans, (s, n) -> if(s.start < {prev_end_sql}, '', {segment_sql})), '')"
    redacted_sql = let_sql(
        "reach",
        prefix_scan_sql("transform(spans, s -> s.end)", "greatest(own, earlier)"),
        f"{joined_sql} || {substring_sql('wide', 'array_max(reach)', 'int(length(wide) / 4)')}",
    )
    redacted_sql = let_sql("wide", code_points_sql(_TEXT_SQL), redacted_sql)
    return docs.withColumn("text", F.expr(f"if(size(spans) > 0, {redacted_sql}, text)"))


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the log odds, regularised towards the identity mapping."""
    design = np.column_stack([margins, np.ones(len(margins))])
    identity = np.array([1.0, 0.0])
    # Using an upper bound on the Hessian guarantees that no Newton step overshoots.
    inv_hessian = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    coef = identity
    for _ in range(CALIBRATION_STEPS):
        coef = coef + inv_hessian @ (
            design.T @ (labels - sigmoid(design @ coef)) + identity - coef
        )
    return float(coef[0]), float(coef[1])


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= precision:
            return float(threshold)
    return UNREACHABLE_THRESHOLD
