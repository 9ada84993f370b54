"""Sample a corpus to match target token proportions along several dimensions at once.

Iterative proportional fitting (raking) finds one factor for each source, language, topic or other
level, such that sampling every document with the product of its factors meets all marginal targets
in expectation. The corpus is aggregated once and then filtered map-side. It is shuffled only if the
factors of a margin are too large to broadcast.
"""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_small, null_safe_join
from staplewatch.distributed.workspace import checkpoint_rows
from staplewatch.llm.columns import deterministic_uniform, whole_text
from staplewatch.llm.labellers import PUNCTUATION
from staplewatch.llm.staging import Scratch
from staplewatch.llm.words import hash_strings, iter_batch_slices, split_words
from staplewatch.llm.worker_memory import release_memory

# Maps margin -> level -> value. The None key covers null and all unlisted levels.
Levels = Mapping[str, Mapping[str | None, float]]

EXPONENT = 0.5
MAX_SWEEPS = 2000
CONVERGENCE_TOLERANCE = 1e-10
FACTOR_RANGE = (1e-30, 1e30)
MIN_CONTENT_WORD_LENGTH = 6

# These thresholds affect the execution strategy, not the result. Above LOCAL_CELLS level
# combinations, raking runs on DataFrames instead of on the driver. Above MAX_INLINE_LEVELS levels,
# a margin's values are joined instead of inlined as SQL literals.
LOCAL_CELLS = 500_000
MAX_INLINE_LEVELS = 128


@dataclass(frozen=True)
class Mixture:
    """Raking factors, with the target and expected token counts for each level.

    The counts differ only if the targets conflict, for example when a source has a single language.
    """

    factors: Levels
    wanted: Levels
    expected: Levels

    def probability(self, margins: Mapping[str, Column]) -> Column:
        """Return the sampling probability of a document with the given levels.

        An omitted margin uses its largest factor, which gives an upper bound.
        """
        factors = (
            (
                _look_up(levels, margins[name])
                if name in margins
                else F.lit(max(levels.values()))
            )
            for name, levels in self.factors.items()
        )
        return _capped_product(factors)


def compute_token_totals(
    rows: DataFrame, margins: Mapping[str, Column], tokens: Column
) -> DataFrame:
    """Sum ``tokens`` for each combination of levels, keeping only positive totals."""
    levels = [level.cast("string").alias(name) for name, level in margins.items()]
    grouped = rows.select(*levels, tokens.alias("tokens")).groupBy(*margins)
    return checkpoint_rows(
        grouped.agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    )


def compute_tempered_targets(
    totals: DataFrame, exponent: float = EXPONENT, named_levels: int | None = None
) -> Levels:
    """Compute targets that flatten each margin by weighting levels as ``tokens ** exponent``.

    Every level gets its own weight by default. If ``named_levels`` is set, only that many of the
    largest levels do, and the rest are pooled with null.
    """
    total_tokens = totals.agg(F.sum("tokens")).first()[0] or 0
    targets = {}
    for name in totals.drop("tokens").columns:
        level_totals = (
            totals.dropna(subset=name)
            .groupBy(name)
            .agg(F.sum("tokens").alias("tokens"))
        )
        if named_levels is not None:
            level_totals = level_totals.orderBy(F.desc("tokens"), name).limit(
                named_levels
            )
        tokens_by_level = dict(level_totals.collect())
        tokens_by_level[None] = total_tokens - sum(tokens_by_level.values())
        targets[name] = {
            level: count**exponent for level, count in tokens_by_level.items()
        }
    return targets


def rake(totals: DataFrame, targets: Levels, fraction: float) -> Mixture:
    """Calibrate probabilities to sample ``fraction`` of the tokens in the target proportions.

    Weights are relative within a margin, and a level with no weight is not sampled. Sampling is
    without replacement: a level that is too small is taken in full, and its shortfall is
    redistributed to the other levels.
    """
    _validate_targets(targets, fraction)
    levels = {
        name: [None, *sorted(set(weights) - {None})]
        for name, weights in targets.items()
    }
    encoded = totals
    code_columns = [f"_number_{name}" for name in levels]
    for code_column, (name, margin_levels) in zip(code_columns, levels.items()):
        level_codes = {level: index for index, level in enumerate(margin_levels)}
        encoded = _with_level_value(encoded, code_column, level_codes, F.col(name))
    # Unlisted levels are pooled first, so the cell count is bounded by the targets, not the data.
    cells = sorted(encoded.groupBy(*code_columns).agg(F.sum("tokens")).collect())
    *codes, tokens = np.array(cells, np.int64).reshape(-1, len(levels) + 1).T

    token_targets = [
        _allocate_budget(
            np.array([targets[name].get(level, 0.0) for level in margin_levels], float),
            np.bincount(code, tokens, len(margin_levels)),
            fraction * tokens.sum(),
        )
        for (name, margin_levels), code in zip(levels.items(), codes)
    ]
    factors = _fit_factors(codes, tokens, token_targets)
    sampled_tokens = tokens * _sampling_probabilities(codes, factors)
    expected = [
        np.bincount(code, sampled_tokens, len(target))
        for code, target in zip(codes, token_targets)
    ]
    return Mixture(
        *(
            {
                name: dict(zip(levels[name], row.tolist()))
                for name, row in zip(levels, table)
            }
            for table in (factors, token_targets, expected)
        )
    )


def rake_tables(
    totals: DataFrame, targets: Levels, fraction: float
) -> dict[str, DataFrame]:
    """Compute the factors of :func:`rake` for any number of levels, without collecting them.

    Returns a DataFrame of levels and factors for each margin. Margins missing from ``targets`` are
    flattened as in :func:`compute_tempered_targets`.
    """
    _validate_targets(targets, fraction)
    margin_names = totals.drop("tokens").columns
    for name, weights in targets.items():
        flagged = _with_level_value(
            totals, "_named", dict.fromkeys(weights, 1) | {None: 0}, F.col(name)
        )
        totals = flagged.withColumn(
            name, F.when(F.col("_named") > 0, F.col(name))
        ).drop("_named")
    budget = fraction * (totals.agg(F.sum("tokens")).first()[0] or 0)
    tables = {
        name: _build_target_table(totals, name, targets.get(name), budget)
        for name in margin_names
    }
    low, high = map(F.lit, FACTOR_RANGE)

    def join_factors() -> DataFrame:
        return reduce(
            lambda df, key: null_safe_join(df, tables[key], [key], "inner"),
            margin_names,
            totals,
        )

    def compute_probability(prefix: str) -> Column:
        return _capped_product([F.col(f"_{prefix}_{name}") for name in margin_names])

    with ExitStack() as previous_sweep:
        for _ in range(MAX_SWEEPS):
            with ExitStack() as sweep:
                scratch = sweep.enter_context(Scratch(totals.sparkSession, "factors"))
                for name in reversed(margin_names):
                    target_col, factor_col = f"_goal_{name}", f"_factor_{name}"
                    expected = F.sum(F.col("tokens") * compute_probability("factor"))
                    scaled = F.least(
                        F.greatest(
                            F.col(factor_col) * F.col(target_col) / expected, low
                        ),
                        high,
                    )
                    levels = join_factors().groupBy(name, target_col, factor_col)
                    levels = levels.agg(
                        F.when(expected > 0, scaled).otherwise(F.col(factor_col))
                    )
                    tables[name] = scratch.store(
                        levels.toDF(name, target_col, f"_before_{name}", factor_col)
                    )
                previous_sweep.close()
                previous_sweep.push(sweep.pop_all())
            if (
                join_factors()
                .filter(
                    F.abs(compute_probability("factor") - compute_probability("before"))
                    > CONVERGENCE_TOLERANCE
                )
                .isEmpty()
            ):
                break
        return {
            name: checkpoint_rows(table.select(name, f"_factor_{name}"))
            for name, table in tables.items()
        }


def mix_documents(
    docs: DataFrame,
    targets: Levels | None = None,
    fraction: float = 0.5,
    topics: int = 8,
    seed: int = 0,
    topic_column: str | None = None,
    token_column: str | None = None,
) -> DataFrame:
    """Sample documents to match target token proportions by ``source``, ``lang`` and topic.

    ``topic_column`` and ``token_column`` name existing topic label and token count columns. If
    omitted, :func:`describe_text` assigns one of ``topics`` topics and counts the words.

    Returns the sampled input rows, with all their columns, as the struct ``document`` alongside
    ``topic``, ``n_tokens`` and ``probability``. Margins missing from ``targets`` are flattened by
    :func:`compute_tempered_targets`. Null is treated as a regular level. Rows without tokens are
    never sampled: those with null or blank text or, if counts are given, without a positive count.
    The random draw depends only on id, text and seed, so duplicate rows are kept or dropped
    together and every run produces the same sample.
    """
    document = F.col("document")
    topic = document[topic_column] if topic_column else F.col("described.topic")
    n_tokens = document[token_column] if token_column else F.col("described.n_tokens")

    def with_text_features(rows: DataFrame) -> DataFrame:
        return rows.select("*", describe_text(document["text"], topics)).select(
            *rows.columns,
            topic.alias("topic"),
            F.greatest(n_tokens, F.lit(0)).alias("n_tokens"),
        )

    rows = docs.select(F.struct("*").alias("document"))
    metadata_margins = {name: document[name] for name in ("source", "lang")}
    margins = {**metadata_margins, "topic": F.col("topic")}
    totals = compute_token_totals(with_text_features(rows), margins, F.col("n_tokens"))
    if totals.count() <= LOCAL_CELLS:
        factors = rake(
            totals, {**compute_tempered_targets(totals), **(targets or {})}, fraction
        ).factors
        max_topic_factor = max(factors["topic"].values())
    else:
        factors = rake_tables(totals, targets or {}, fraction)
        max_topic_factor = factors["topic"].agg(F.max("_factor_topic")).first()[0]
    for name, level in metadata_margins.items():
        rows = _with_level_value(rows, f"_factor_{name}", factors[name], level)
    metadata_factors = [F.col(f"_factor_{name}") for name in metadata_margins]
    random_draw = deterministic_uniform(
        F.lit(f"mix {seed}"), "document.doc_id", "document.text"
    )
    # Pre-filter rows that cannot be sampled under any topic to avoid tokenizing them a second time.
    candidates = with_text_features(
        rows.filter(
            random_draw < _capped_product([*metadata_factors, F.lit(max_topic_factor)])
        )
    )
    probability = _capped_product([*metadata_factors, F.col("_factor_topic")])
    return (
        _with_level_value(
            candidates, "_factor_topic", factors["topic"], margins["topic"]
        )
        .select("document", "topic", "n_tokens", probability.alias("probability"))
        .filter((random_draw < F.col("probability")) & (F.col("n_tokens") > 0))
    )


def describe_text(text: Column | str, topics: int) -> Column:
    """Return a struct column ``described`` with each text's ``topic`` and ``n_tokens``.

    The topic is a proxy for corpora without topic labels. It is a MinHash of the longer words, so
    texts with more vocabulary overlap are more likely to get the same topic.
    """

    def describe_slice(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, PUNCTUATION))
        is_short = pc.utf8_length(normalized).to_numpy() < MIN_CONTENT_WORD_LENGTH
        hashes = hash_strings(normalized) >> 1 | is_short.astype(np.uint64) << 63
        topic = words.per_text(hashes[words.codes], np.minimum) % topics
        return pa.StructArray.from_arrays(
            [topic.astype(np.int32), words.counts.astype(np.int64)],
            ["topic", "n_tokens"],
        )

    @F.arrow_udf("topic int, n_tokens long")
    def describe(texts: pa.Array) -> pa.Array:
        features = [
            describe_slice(texts[batch_slice])
            for batch_slice in iter_batch_slices(texts)
        ]
        release_memory()
        return pa.concat_arrays(features)

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it
    # for a filter on its result.
    return describe.asNondeterministic()(whole_text(text)).alias("described")


def _validate_targets(targets: Levels, fraction: float) -> None:
    if not 0 < fraction <= 1 or any(
        w < 0 for levels in targets.values() for w in levels.values()
    ):
        raise ValueError(
            "fraction must be above 0 and at most 1, and no weight may be negative"
        )


def _capped_product(factors: Iterable[Column]) -> Column:
    return F.least(reduce(mul, factors, F.lit(1.0)), F.lit(1.0))


def _with_level_value(
    rows: DataFrame,
    output_col: str,
    values: Mapping[str | None, float] | DataFrame,
    level: Column,
) -> DataFrame:
    """Add a column with the value for each row's level, from a mapping or a lookup DataFrame."""
    if isinstance(values, Mapping):
        if len(values) <= MAX_INLINE_LEVELS:
            return rows.withColumn(output_col, _look_up(values, level))
        default = values[None]
        lookup_data = {
            "level": pa.array(list(values), pa.string()),
            "value": list(values.values()),
        }
        values = rows.sparkSession.createDataFrame(pa.table(lookup_data))
    else:
        default = dict(values.filter(values[0].isNull()).collect()).get(None, 0)
    values = broadcast_if_small(values.toDF("_level", output_col))
    rows = null_safe_join(
        rows.withColumn("_level", level.cast("string")), values, ["_level"], "left"
    )
    return rows.drop("_level").withColumn(
        output_col, F.coalesce(output_col, F.lit(default))
    )


def _look_up(values: Mapping[str | None, float], level: Column) -> Column:
    map_args = [
        F.lit(item) for pair in values.items() if pair[0] is not None for item in pair
    ]
    lookup = (
        [F.try_element_at(F.create_map(*map_args), level.cast("string"))]
        if map_args
        else []
    )
    return F.coalesce(*lookup, F.lit(values[None]))


def _allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to the weights, capped at each level's available tokens."""
    allocation = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        allocation[active] = (
            (budget - allocation[~active].sum())
            * weights[active]
            / weights[active].sum()
        )
        exhausted = allocation > available
        if not exhausted.any():
            break
        allocation = np.minimum(allocation, available)
        active = active & ~exhausted
    return allocation


def _build_target_table(
    totals: DataFrame,
    name: str,
    weights: Mapping[str | None, float] | None,
    budget: float,
) -> DataFrame:
    """Build a margin's per-level token targets (see :func:`_allocate_budget`) and initial factors."""
    tokens, weight = F.col("tokens"), F.col("_weight")
    levels = totals.groupBy(name).agg(F.sum(tokens).alias("tokens"))
    if weights is None:
        levels = checkpoint_rows(levels.withColumn("_weight", tokens**EXPONENT))
    else:
        weights = {None: 0.0} | {
            level: float(value) for level, value in weights.items()
        }
        levels = checkpoint_rows(
            _with_level_value(levels, "_weight", weights, F.col(name))
        )
    scale, previous_active_count = 0.0, None
    while True:
        exhausted = weight * scale > tokens
        exhausted_tokens, active_weight, active_count = levels.agg(
            F.sum(F.when(exhausted, tokens).otherwise(0)),
            F.sum(F.when(~exhausted, weight)),
            F.count_if(~exhausted),
        ).first()
        if not active_weight or active_count == previous_active_count:
            break
        scale = max(scale, (budget - exhausted_tokens) / active_weight)
        previous_active_count = active_count
    target = F.least(weight * scale, tokens)
    initial_factor = (target > 0).cast("double")
    return levels.select(
        name, target.alias(f"_goal_{name}"), initial_factor.alias(f"_factor_{name}")
    )


def _sampling_probabilities(
    codes: Sequence[np.ndarray], factors: Sequence[np.ndarray]
) -> np.ndarray:
    return np.minimum(
        np.prod([factor[code] for code, factor in zip(codes, factors)], axis=0), 1
    )


def _fit_factors(
    codes: Sequence[np.ndarray], tokens: np.ndarray, token_targets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Run iterative proportional fitting. The first margin is scaled last, so it wins conflicts."""
    factors = [(target > 0).astype(float) for target in token_targets]
    for _ in range(MAX_SWEEPS):
        previous_probs = _sampling_probabilities(codes, factors)
        for code, target, factor in reversed(list(zip(codes, token_targets, factors))):
            expected = np.bincount(
                code, tokens * _sampling_probabilities(codes, factors), len(target)
            )
            nonzero = expected > 0
            factor[nonzero] = np.clip(
                factor[nonzero] * target[nonzero] / expected[nonzero], *FACTOR_RANGE
            )
        if np.allclose(
            previous_probs,
            _sampling_probabilities(codes, factors),
            rtol=0,
            atol=CONVERGENCE_TOLERANCE,
        ):
            break
    return factors
