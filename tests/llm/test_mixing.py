"""Tests for raking to marginal targets and sampling with the raked probabilities."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staplewatch.llm import jobs, mixing
from staplewatch.llm.columns import deterministic_uniform
from staplewatch.llm.mixing import (
    Mixture,
    describe_text,
    mix_documents,
    rake,
    compute_tempered_targets,
)
from tests.llm.support import make_documents_df, generate_prose
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

TOTALS_SCHEMA = "source string, lang string, tokens long"


def test_raking_matches_marginals_and_preserves_odds_ratio(spark):
    cells = [("a", "en", 8000), ("a", "fr", 1000), ("b", "en", 1500), ("b", "fr", 2500)]
    totals = spark.createDataFrame(cells, TOTALS_SCHEMA)
    mixture = rake(
        totals, {"source": {"a": 1, "b": 1}, "lang": {"en": 3, "fr": 2}}, 0.2
    )
    prob = mixture.probability({name: F.col(name) for name in ("source", "lang")})
    a_en, a_fr, b_en, b_fr = (
        row[0] for row in totals.select(prob * F.col("tokens")).collect()
    )
    assert (a_en + a_fr, b_en + b_fr, a_en + b_en) == pytest.approx((1300, 1300, 1560))
    assert a_en * b_fr / (a_fr * b_en) == pytest.approx(8000 * 2500 / (1000 * 1500))


def test_omitted_margin_uses_max_probability_across_its_levels(spark):
    factors = {
        "source": {"a": 0.25, None: 2.0},
        "lang": {"en": 0.5, "fr": 1.5, None: 0.0},
    }
    cells = spark.sql("VALUES ('a'), ('b'), (NULL)").toDF("source")
    upper_bound = Mixture(factors, {}, {}).probability({"source": F.col("source")})
    assert [row[0] for row in cells.select(upper_bound).collect()] == [0.375, 1, 1]


def test_samples_every_row_with_draw_below_its_probability(spark):
    rows = [(n, generate_prose(n, 20), "en", "ab"[n % 5 == 0]) for n in range(1000)]
    docs = make_documents_df(spark, rows)
    sample = mix_documents(docs, {"topic": {"0": 3, "1": 1}}, fraction=0.3, topics=2)
    sampled_rows = sample.select(
        "document.doc_id", "document.source", "topic", "probability"
    ).collect()
    probs = {(row.source, row.topic): row.probability for row in sampled_rows}
    uniform_draw = deterministic_uniform(F.lit("mix 0"), "doc_id", "text").alias("lot")
    draws = docs.select(
        "doc_id", "source", describe_text("text", 2), uniform_draw
    ).collect()
    expected = [
        row.doc_id for row in draws if row.lot < probs[row.source, row.described.topic]
    ]
    assert sorted(row.doc_id for row in sampled_rows) == sorted(expected)


def test_handles_small_missing_and_unlisted_levels(spark):
    cells = [
        ("big", "en", 9000),
        ("small", "en", 100),
        ("other", "en", 600),
        (None, "en", 300),
    ]
    totals = spark.createDataFrame(cells, TOTALS_SCHEMA)
    mixture = rake(totals, {"source": {"big": 1, "small": 1, "absent": 1}}, 0.5)
    expected = {None: 0, "absent": 0, "big": 4900, "small": 100}
    assert mixture.expected["source"] == pytest.approx(expected)
    pooled = compute_tempered_targets(totals, exponent=1, named_levels=1)["source"]
    assert pooled == {"big": 9000, None: 1000}


def test_conflicting_targets_satisfy_first_margin(spark):
    totals = spark.createDataFrame(
        [("a", "en", 1000), ("b", "fr", 1000)], TOTALS_SCHEMA
    )
    mixture = rake(
        totals, {"source": {"a": 1, "b": 1}, "lang": {"en": 9, "fr": 1}}, 0.2
    )
    assert mixture.expected["source"] == pytest.approx({None: 0, "a": 200, "b": 200})
    assert mixture.wanted["lang"]["en"] == pytest.approx(360)


def test_sample_matches_target_shares_regardless_of_partitioning(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(8000):
        source = rng.choice("aaaabbc")
        lang = rng.choice(["en", "en", "fr"] if source == "a" else ["en", "fr"])
        rows.append(
            (doc_id, generate_prose(doc_id, rng.randrange(10, 30)), lang, source)
        )
    targets = {
        "source": {"a": 0.4, "b": 0.3, "c": 0.3},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {"0": 0.65, "1": 0.35},
    }
    docs = make_documents_df(spark, rows)
    sample = mix_documents(docs, targets, fraction=0.3, topics=2)
    sampled_rows = sample.select(
        "document.source", "document.lang", "topic", "n_tokens"
    ).collect()
    total_tokens = sum(row.n_tokens for row in sampled_rows)
    assert total_tokens == pytest.approx(
        0.3 * sum(len(row[1].split()) for row in rows), rel=0.05
    )
    for margin, target_shares in targets.items():
        shares = Counter()
        for row in sampled_rows:
            shares[str(row[margin])] += row.n_tokens / total_tokens
        assert shares == pytest.approx(target_shares, abs=0.03)
    repartitioned_sample = mix_documents(
        docs.repartition(7), targets, fraction=0.3, topics=2
    )
    assert_same_rows(
        repartitioned_sample.select("document.doc_id"), sample.select("document.doc_id")
    )


def test_precomputed_topics_and_token_counts_skip_text_processing(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "string(NULL) AS text",
        "'en' AS lang",
        "'web' AS source",
        "if(id % 4 = 0, 'law', 'sport') AS subject",
        "nullif(id % 11 - 2, 0) AS length",
    )
    targets = {"topic": {"law": 1, "sport": 1}}
    sample = mix_documents(
        docs, targets, 0.3, topic_column="subject", token_column="length"
    )
    expected_tokens = 0.15 * sum(max(n % 11 - 2, 0) for n in range(20_000))
    tokens_by_topic = dict(
        sample.groupBy("topic").agg(F.sum("document.length")).collect()
    )
    assert tokens_by_topic == pytest.approx(
        {"law": expected_tokens, "sport": expected_tokens}, rel=0.06
    )
    assert sample.filter("coalesce(document.length, 0) <= 0").isEmpty()
    assert "Python" not in get_physical_plan(sample)


def make_token_counts_df(spark, rows):
    schema = "doc_id long, source string, lang string, subject string, length long"
    return spark.createDataFrame(rows, schema).withColumn("text", F.lit("text"))


def test_skewed_high_cardinality_sources_each_get_their_own_share(spark):
    rows = [
        (n, f"small {n}" if n < 1000 else "hot", "en", "law", 10) for n in range(1500)
    ]
    docs = make_token_counts_df(spark, rows)
    sample = mix_documents(docs, topic_column="subject", token_column="length")
    probs = dict(sample.select("document.source", "probability").collect())
    tokens_per_weight = 7500 / (5000**0.5 + 1000 * 10**0.5)
    assert probs.pop("hot") == pytest.approx(tokens_per_weight / 5000**0.5)
    assert len(probs) > 650
    assert list(probs.values()) == pytest.approx(
        [tokens_per_weight / 10**0.5] * len(probs)
    )


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    sources = ["hot"] * 20 + ["middle"] * 6 + [None] * 4 + ["tiny"]
    langs = ["en", "en", "fr", None, "de"]
    rows = [(n, sources[n % 31], langs[n % 5], "law", 7) for n in range(31 * 5 * 4)]
    docs = make_token_counts_df(spark, rows)
    targets = {"lang": {"en": 2, "de": 0, None: 1}}

    def collect_probabilities(targets, fraction):
        sample = mix_documents(docs, targets, fraction, 8, 0, "subject", "length")
        return dict(sample.select("document.doc_id", "probability").collect())

    cases = [(targets, 0.2), ({"lang": {"en": 2, None: 3}}, 0.7)]
    in_memory = [collect_probabilities(*case) for case in cases]
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    for case, expected in zip(cases, in_memory):
        assert collect_probabilities(*case) == pytest.approx(expected)


def test_handles_edge_case_rows(spark):
    nonblank_rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, generate_prose(0, 200_000), "en", "x"),
    ]
    docs = make_documents_df(
        spark, [*nonblank_rows, (2, None, "en", "x"), (3, " ", "en", "x")]
    )
    sample = mix_documents(docs, fraction=1).select("document.*")
    assert sample.columns == docs.columns
    assert_same_rows(sample.select("doc_id", "text", "lang", "source"), nonblank_rows)
    assert mix_documents(make_documents_df(spark, [])).collect() == []


def test_job_samples_half_the_words_without_a_shuffle(spark, sample_dir):
    sample = jobs.source_mixing(spark, sample_dir)
    total_words = sum(
        len((row["text"] or "").split())
        for row in read_table_rows(sample_dir, "documents")
    )
    assert sample.agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        total_words / 2, rel=0.25
    )
    assert "Exchange" not in get_physical_plan(sample)
