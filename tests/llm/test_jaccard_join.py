"""Tests for the Jaccard join and connected components against an all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from staplewatch.llm import crowded_tiles, jaccard_join
from staplewatch.llm.components import connected_components
from staplewatch.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from staplewatch.llm.shingles import (
    build_bitmap_signature,
    exact_difference,
    least_difference,
)
from staplewatch.llm.staging import Scratch
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    lower,
    generate_prose,
)
from tests.support import assert_same_rows, get_input_files


def find_connected_components(edges) -> dict[int, int]:
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_join(rows, width: int, threshold_percent: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = re.findall("[^ \t-\r]+", lower(text))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append((doc_id, {tuple(words[i : i + width]) for i in starts}))
    roots = find_connected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if a
        and None not in (left_id, right_id)
        and 100 * len(a & b) >= threshold_percent * len(a | b)
    )
    return [
        (doc_id, len(shingles), roots.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    ]


def make_borderline_corpus() -> list[tuple]:
    """Build clusters, chains and shared passages with similarities spread around any threshold."""
    rng, texts = random.Random(0), []
    for group in range(25):
        base = generate_prose(group, rng.choice([6, 20, 36, 68, 135, 260]))
        for variant in range(rng.choice([1, 3, 12])):
            words = apply_random_edits(
                base, f"{group} {variant}", rng.randrange(len(base) // 200 + 2)
            ).split()
            texts.append(" ".join(words[: len(words) - rng.randrange(len(words) // 3)]))
    for step in range(30):
        texts.append(
            apply_random_edits(texts[-1] if step else generate_prose("chain"), step, 3)
        )
    texts += [
        f"{generate_prose('passage', 80)} {generate_prose(-n, 4 + n)}"
        for n in range(1, 40)
    ]
    texts += rng.sample(texts, 20)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width, percent", [(5, 75), (2, 40), (3, 100)])
def test_groups_match_brute_force(spark, many_partitions, width, percent):
    rows = make_borderline_corpus()
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), width, percent, slice_bytes=10_000
    )
    assert_same_rows(result_df, brute_force_jaccard_join(rows, width, percent))


@pytest.mark.parametrize("crowded_sets", [0, 32])
def test_template_variants_near_threshold_match_brute_force(
    spark, monkeypatch, crowded_sets
):
    monkeypatch.setattr(jaccard_join, "CROWDED_SETS", crowded_sets)
    monkeypatch.setattr(crowded_tiles, "BLOCK_SHINGLES", 20_000)
    rows = [
        (1000 + n, apply_random_edits(generate_prose("template", 140), n, 3))
        for n in range(250)
    ]
    rows += make_borderline_corpus()
    expected = brute_force_jaccard_join(rows, 5, 75)
    assert 20 < len({row[2] for row in expected[:250]}) < 230
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows)), expected
    )


def test_similarity_equal_to_threshold_matches_across_size_bands(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    rows = list(
        enumerate(
            [
                make_text("a", 64),
                make_text("a", 48),
                make_text("b", 64),
                make_text("b", 47),
            ]
        )
    )
    result_df = find_near_duplicate_groups(make_documents_df(spark, rows))
    assert_same_rows(result_df, [(0, 64, 0), (1, 48, 0), (2, 64, 2), (3, 47, 3)])


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (7, text_b),
        (9, text_b),
        (3, None),
        (4, ""),
    ]
    rows += [(9, text_b), (9, text_b.upper()), (3, None)] * 20
    docs_df = make_documents_df(spark, rows)
    assert_same_rows(
        find_near_duplicate_groups(docs_df), brute_force_jaccard_join(rows, 5, 75)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(None, text_a), (5, text_a), (3, None), (4, "")],
    )


def test_bitmap_signatures_give_tight_lower_bound_on_symmetric_difference():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 700, np.uint64)
    lower_bounds = []
    exact_diffs = []
    for _ in range(300):
        a, b = (
            np.sort(hashes[rng.integers(40) : rng.integers(450, 600)]) for _ in range(2)
        )
        lower_bounds.append(
            least_difference(build_bitmap_signature(a), build_bitmap_signature(b))
        )
        exact_diffs.append(exact_difference(a.tobytes(), b.tobytes()))
        assert lower_bounds[-1] <= exact_diffs[-1] == len(set(a) ^ set(b))
    assert sum(lower_bounds) > 0.9 * sum(exact_diffs)


def test_connected_components_merges_edges_across_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:100], nodes[1:101]),
        *((nodes[150], node) for node in nodes[150:250]),
    ]
    edges += zip(nodes[250::2], nodes[251::2])
    expected = [
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    ]
    with Scratch(spark, "components") as scratch:
        result_df = connected_components(
            spark.createDataFrame(edges * 2), scratch, links_per_task=50
        )
        assert_same_rows(result_df, expected)


def test_scratch_tables_are_coalesced_and_cleaned_up(spark, configure, many_partitions):
    configure(
        {
            "spark.sql.shuffle.partitions": str(
                11 * spark.sparkContext.defaultParallelism
            )
        }
    )
    with Scratch(spark, "gathered", files=1) as scratch:
        stored_df = scratch.store(
            spark.range(2000).selectExpr("id % 1000 AS n").distinct()
        )
        files = get_input_files(stored_df)
        assert (
            stored_df.count() == 1000
            and len(files) <= spark.sparkContext.defaultParallelism
        )
    assert not any(file.exists() for file in files)
