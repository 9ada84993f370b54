"""Tests for URL filtering rules and the boosted-tree fallback. All URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from staplewatch.llm import jobs
from staplewatch.llm.boosting import fit_boosted_trees
from staplewatch.llm.url_filter import (
    fit_url_model,
    classify_urls,
    generate_seed_labels,
)
from tests.llm.support import make_partitioned_df
from tests.support import assert_same_rows, get_physical_plan


def pages(spark, rows):
    schema = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "blocked": pa.bool_()}
    )
    return make_partitioned_df(
        spark, pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    )


def made_up_url(number: int) -> tuple[int, str, bool]:
    """Generate a synthetic (page_id, url, blocked) row.

    Blocked URLs have a random hex host, many query parameters, or a specific domain suffix
    with the same shape as the allowed ones.
    """
    rng = random.Random(number)
    name = "".join(rng.choices(["ba", "lo", "ri", "ten", "mu", "sha"], k=5))
    host = f"{name}.{rng.choice(['one', 'two'])}.test"
    query = "p=1"
    variant = rng.randrange(9)
    if variant == 0:
        host = f"{rng.getrandbits(48):x}.one.test"
    elif variant == 1:
        query = "&".join(f"{key}={rng.randrange(99)}" for key in "abcdef")
    elif variant == 2:
        host = f"{name}.six.test"
    return (
        number,
        f"https://{host}/{name[:4]}/{rng.randrange(999)}?{query}",
        variant < 3,
    )


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    long_path = "/en/" + "x" * 200_000
    cases = [
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
        (
            "http://A.Example.COM/en/?q#f",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/", "block"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    urls = pages(spark, [(None, case[0]) for case in cases])
    classified_df = classify_urls(
        urls, fit_url_model(generate_seed_labels(urls)), jobs.URL_RULES
    )
    assert_same_rows(
        classified_df.drop("block_probability"), [(None, *case[1:]) for case in cases]
    )


def test_accuracy_on_held_out_urls(spark):
    model = fit_url_model(pages(spark, map(made_up_url, range(3000))), sample_size=1000)
    held_out = [made_up_url(page_id) for page_id in range(5000, 6000)]
    classified_df = classify_urls(pages(spark, held_out), model)
    verdicts = dict(classified_df.select("page_id", "verdict").collect())
    assert (
        np.mean([(verdicts[n] == "block") == blocked for n, _, blocked in held_out])
        > 0.97
    )


def test_job_blocks_seed_hosts_without_matching_rule(spark, sample_dir):
    classified_df = jobs.url_filter(spark, sample_dir)
    assert "Python" not in get_physical_plan(classified_df)
    unmatched_df = classified_df.filter("rule IS NULL").selectExpr(
        "'x://' || host AS url", "verdict"
    )
    assert_same_rows(
        unmatched_df.selectExpr("url", "verdict = 'block'"),
        generate_seed_labels(unmatched_df),
    )


def test_model_trained_without_labels_allows_all_urls(spark):
    model = fit_url_model(pages(spark, []))
    assert classify_urls(pages(spark, []), model).collect() == []
    assert (
        classify_urls(pages(spark, [(1, "http://a.test/")]), model).first().verdict
        == "allow"
    )


def test_boosted_tree_sql_margin_matches_numpy(spark):
    features = np.random.default_rng(0).normal(size=(2000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)
    trees = fit_boosted_trees(features[:1500], labels[:1500] * 1.0)
    held_out = features[1500:]
    assert np.mean((trees.margin(held_out) > 0) == labels[1500:]) > 0.95
    sql_margins = spark.createDataFrame(held_out.tolist(), list("abc")).selectExpr(
        trees.margin_sql("abc")
    )
    assert [row[0] for row in sql_margins.collect()] == pytest.approx(
        trees.margin(held_out)
    )
