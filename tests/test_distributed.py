"""Tests for distributed ranks, medians, regression and clustering against single-node results."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staplewatch.distributed import clustering
from staplewatch.distributed.clustering import standardised_k_means
from staplewatch.distributed.joins import broadcast_if_small, null_safe_join
from staplewatch.distributed.least_squares import LinearModel
from staplewatch.distributed.medians import exact_median
from staplewatch.distributed.ordering import (
    ntile_from_position,
    add_row_numbers,
    rank_descending,
)
from staplewatch.distributed.workspace import new_scratch_dir, run_concurrently
from staplewatch.errors import BuildError
from tests.brute_force import group_by_prefix, fit_least_squares
from tests.support import assert_same_rows, get_physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed(spark):
    """Create a skewed DataFrame where most rows are in one group and a third share one score."""
    rng = random.Random(1)
    groups = ["hot"] * 12 + ["warm", "warm", "cool", None]
    rows = [
        (
            n,
            rng.choice(groups),
            rng.choice([0.0, rng.gauss(0, 1), rng.randrange(5) / 2]),
            n % 7 + 1,
        )
        for n in range(3000)
    ]
    rows += [(3000 + n, rng.choice(groups), None, 2) for n in range(300)]
    rows += [(4000 + n, f"tiny {n % 4 * (n % 3)}", float(n), 1) for n in range(14)]
    return spark.createDataFrame(
        rows, "id long, team string, score double, weight long"
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_and_ntiles_match_window_functions(skewed, by):
    order_by = [F.desc("score"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    assert_same_rows(
        add_row_numbers(skewed, order_by, by).select(
            "id", "position", ntile_from_position(4)
        ),
        skewed.select("id", F.row_number().over(window), F.ntile(4).over(window)),
    )


def test_global_row_numbers_are_sequential_across_partitions(skewed):
    rows = collect_rows(
        add_row_numbers(skewed, ["id"]).select(F.spark_partition_id(), "position")
    )
    assert [position for _, position in rows] == list(range(1, len(rows) + 1))
    assert len({partition_id for partition_id, _ in rows}) > 1


@pytest.mark.parametrize("by", [[], ["team"]])
def test_weighted_rank_matches_rank_over_exploded_rows(skewed, by):
    exploded_df = skewed.withColumn("copy", F.expr("explode(sequence(1, weight))"))
    rank = F.rank().over(Window.partitionBy(*by).orderBy(F.desc_nulls_last("score")))
    assert_same_rows(
        rank_descending(skewed, F.col("score"), "rank", by, F.col("weight")).select(
            "id", "rank"
        ),
        exploded_df.select("id", rank).distinct(),
    )


@pytest.mark.parametrize("accuracy", [5, 40, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(skewed, accuracy):
    scores = collect_rows(skewed.filter("score IS NOT NULL").select("team", "score"))
    scores_by_team = {
        team: [score for name, score in scores if name == team] for team in dict(scores)
    }
    expected = [
        (team, len(values), statistics.median(values))
        for team, values in scores_by_team.items()
    ]
    assert_same_rows(
        exact_median(skewed, ["team"], "score", accuracy), expected, tolerance=0
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_only_below_size_threshold(skewed, limit, join):
    counts_df = broadcast_if_small(skewed.groupBy("team").count(), limit)
    joined_df = null_safe_join(skewed, counts_df, ["team"], "inner")
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == skewed.count()


def test_fit_returns_minimum_norm_solution_for_any_matrix_rank(spark):
    rng, rows = np.random.default_rng(3), []
    for case_id in range(240):
        rank = case_id % 5
        num_rows = [1, 2, 3, 4, 9, 40][case_id % 6]
        mixing_matrix = rng.integers(-2, 3, (rank, 4)) * [0.1, 1, 100, 1]
        features = rng.normal(size=(num_rows, rank)) @ mixing_matrix + rng.uniform(
            0, 20, 4
        )
        rows += [(case_id, *map(float, row), rng.normal()) for row in features]
    expected = [
        (
            *key,
            len(group),
            *fit_least_squares(np.array(group)[:, :4], np.array(group)[:, 4]),
        )
        for key, group in group_by_prefix(rows, 1).items()
    ]
    df = spark.createDataFrame(
        rows, "id long, a double, b double, c double, d double, y double"
    )
    model = LinearModel("y", {col_name: f"slope_{col_name}" for col_name in "abcd"})
    assert_same_rows(model.fit(df, ["id"]), expected, tolerance=1e-7)


@pytest.mark.parametrize(
    ("points", "used"),
    [
        ([(1.0, 2.0)] * 5, 1),
        ([(0.0, 1.0), (1.0, 1.0), (2.0, 1.0)] * 3, 3),
        ([(0.0, 0.0), (1e-5, 0.0), (2e-5, 0.0), (3e-5, 0.0)] * 5 + [(9.0, 9.0)], 4),
    ],
)
def test_k_means_uses_all_clusters_unless_too_few_distinct_points(spark, points, used):
    clustered_df = standardised_k_means(
        spark.createDataFrame(points, "x double, y double"), "x", "y", 4
    )
    assert {row.cluster for row in clustered_df.collect()} == set(range(1, used + 1))


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_scratch_dir(spark, "job")
    second_dir = new_scratch_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_k_means_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    points_df = spark.range(50).selectExpr("sin(id) AS x", "cos(3 * id) AS y")
    with pytest.raises(BuildError, match="not settled"):
        standardised_k_means(points_df, "x", "y", 4)
