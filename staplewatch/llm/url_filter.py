"""Classify URLs as allowed or blocked using explicit rules, falling back to boosted trees.

The model uses only lexical URL features and host suffix statistics. The trees are compiled to a
SQL expression, so scoring a table needs no Python on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_small
from staplewatch.llm.boosting import BoostedTrees, fit_boosted_trees
from staplewatch.llm.columns import bounded_sample, whole_text
from staplewatch.llm.urls import url_host, url_path, url_query

# Keywords that flag gambling, adult, pharmacy and tracking sites, matched as whole host tokens.
SEED_WORDS = (
    "ads adult bet bets betting casino escort gambling lottery pharma pills poker porn spam"
    " tracker viagra xxx"
).split()

# Hosts are hashed into folds and suffix statistics are computed out-of-fold. Otherwise a host's
# own label would leak into its training features and overstate performance on unseen hosts.
NUM_FOLDS = 5
SUFFIX_LABELS = (1, 2)
PRIOR_URLS = 20


def _count_chars_sql(text_expr: str, char_class: str) -> str:
    return f"regexp_count({text_expr}, '[{char_class}]')"


def _entropy_sql(text_expr: str) -> str:
    char_prob = (
        f"(1 - length(replace({text_expr}, c)) / greatest(length({text_expr}), 1))"
    )
    char_probs = f"transform(array_distinct(split({text_expr}, '')), c -> {char_prob})"
    return f"aggregate({char_probs}, 0D, (bits, p) -> bits - coalesce(p * log2(p), 0))"


LEXICAL_FEATURES = {
    "length": "length(spelling)",
    "host_length": "length(host)",
    "host_depth": _count_chars_sql("host", "."),
    "path_depth": _count_chars_sql("path", "/"),
    "host_hyphens": _count_chars_sql("host", "-"),
    "digit_ratio": f"{_count_chars_sql('spelling', '0-9')} / greatest(length(spelling), 1)",
    "host_digit_ratio": f"{_count_chars_sql('host', '0-9')} / greatest(length(host), 1)",
    "entropy": _entropy_sql("spelling"),
    "host_entropy": _entropy_sql("host"),
    "parameters": "regexp_count(query, '[^&]+')",
    "query_length": "length(query)",
    "escapes": _count_chars_sql("spelling", "%@"),
}
FEATURES = [
    *LEXICAL_FEATURES,
    *(
        f"suffix_{stat}_{labels}"
        for labels in SUFFIX_LABELS
        for stat in ("rate", "share")
    ),
]


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, suffix statistics from all labelled URLs, and the overall block rate."""

    trees: BoostedTrees
    suffixes: DataFrame
    base_rate: float


def generate_seed_labels(
    urls: DataFrame, keywords: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Return ``url`` and a weak ``blocked`` label, true if a host token is a seed keyword."""
    tokens = F.split(url_host("url"), "[^a-z]+")
    return urls.select(
        "url", F.arrays_overlap(tokens, F.lit(list(keywords))).alias("blocked")
    )


def fit_url_model(labelled: DataFrame, sample_size: int = 15_000) -> UrlModel:
    """Fit the model on ``url`` and the boolean ``blocked``, dropping rows where either is null.

    Suffix statistics use all remaining rows. The trees are fitted on at most ``sample_size`` rows.
    """
    labelled = _with_url_parts(labelled.select("url", "blocked").dropna())
    total, base_rate = labelled.selectExpr(
        "count(*)", "coalesce(avg(int(blocked)), 0)"
    ).first()
    suffix_stats = broadcast_if_small(
        _compute_suffix_statistics(labelled, max(total, 1), base_rate)
    )
    sample = bounded_sample(labelled, total, sample_size, "url", "blocked")
    rows = (
        _with_features(sample, suffix_stats, base_rate)
        .select(*FEATURES, "blocked")
        .collect()
    )
    matrix = np.array(sorted(rows), float).reshape(-1, len(FEATURES) + 1)
    return UrlModel(
        fit_boosted_trees(matrix[:, :-1], matrix[:, -1]), suffix_stats, base_rate
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches,
    ``rule`` is null and the URL is blocked if its probability exceeds ``threshold``. A null URL, or
    one without ``://``, has an empty host and path. Each input row of ``page_id`` and ``url``
    yields one output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    pages = _with_url_parts(pages.select("page_id", "url"))
    margin = F.expr(model.trees.margin_sql(FEATURES))
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        _with_features(pages, model.suffixes, model.base_rate)
        .withColumns(
            {
                "fit": _match_longest_rule(rules),
                "block_probability": 1 / (1 + F.exp(-margin)),
            }
        )
        .withColumn("verdict", F.coalesce("fit.verdict", model_verdict))
        .select("page_id", "host", "path", "fit.rule", "verdict", "block_probability")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dot_prefixed_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dot_prefixed_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_url_parts(urls: DataFrame) -> DataFrame:
    extractors = {
        "host": url_host,
        "path": url_path,
        "query": url_query,
        "spelling": whole_text,
    }
    urls = urls.withColumns(
        {name: extract("url") for name, extract in extractors.items()}
    )
    return urls.withColumn("fold", F.pmod(F.xxhash64("host"), F.lit(NUM_FOLDS)))


def _host_suffix(labels: int) -> Column:
    return F.concat(F.lit(f"{labels}:"), F.substring_index("host", ".", -labels))


def _compute_suffix_statistics(
    labelled: DataFrame, total: int, base_rate: float
) -> DataFrame:
    """Compute the out-of-fold smoothed block rate and URL share for each suffix and fold."""
    suffix = F.explode(F.array(*map(_host_suffix, SUFFIX_LABELS))).alias("suffix")
    other_folds = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)), F.col("fold"))
    )
    smoothed_rate = (F.sum("blocked") + PRIOR_URLS * base_rate) / (
        F.sum("urls") + PRIOR_URLS
    )
    return (
        labelled.select(suffix, F.col("fold").cast("int"), "blocked")
        .groupBy("suffix", "fold")
        .agg(F.count("*").alias("urls"), F.count_if("blocked").alias("blocked"))
        .withColumn("fold", other_folds)
        .groupBy("suffix", "fold")
        .agg(smoothed_rate.alias("rate"), (F.sum("urls") / total).alias("share"))
    )


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, base_rate: float
) -> DataFrame:
    # Add lexical features before the joins so each is computed once, not at every tree split.
    urls = urls.withColumns(
        {name: F.expr(sql) for name, sql in LEXICAL_FEATURES.items()}
    )
    for labels in SUFFIX_LABELS:
        rate_col = f"suffix_rate_{labels}"
        share_col = f"suffix_share_{labels}"
        urls = (
            urls.withColumn("suffix", _host_suffix(labels))
            .join(
                suffix_stats.toDF("suffix", "fold", rate_col, share_col),
                ["suffix", "fold"],
                "left",
            )
            .fillna({rate_col: base_rate, share_col: 0.0})
        )
    return urls
