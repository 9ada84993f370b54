"""Two-dimensional k-means whose result does not depend on partitioning.

MLlib initialises k-means from per-partition samples, so repartitioning the same rows can change the
clusters. Here the initial centres come from a coarse grid of counts and are refined by Lloyd's
algorithm over all points, with one aggregation per iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.workspace import checkpoint_rows
from staplewatch.errors import BuildError

# Grid cells per unit of asinh(z). A z-score is bounded by the square root of the point count, so
# even 2^63 points give at most 361 cells per axis.
GRID_DENSITY = 8
NUM_RESTARTS = 10
MAX_PASSES = 1000
# Stop iterating once at most this fraction of points is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.002
# Standard deviations and distances below this are treated as rounding error.
EPSILON = 1e-12

Centres = Sequence[Sequence[float]]


def standardised_k_means(
    rows: DataFrame, x: str, y: str, num_clusters: int
) -> DataFrame:
    """Add ``cluster`` (from 1, by ascending mean ``x``) and ``distance`` to the cluster mean.

    Both columns are standardised first. No cluster is empty unless there are too few points.
    """
    points_df = _standardise(checkpoint_rows(rows), x, y)
    centres, means = _run_lloyd_iterations(
        points_df, _init_centres(points_df, num_clusters), num_clusters
    )
    cluster_ids = [sorted(means).index(mean) + 1 for mean in means]
    return points_df.selectExpr(
        "*", f"{_nearest_centre_sql(centres)} AS _own"
    ).selectExpr(
        *rows.columns,
        f"bigint(array({', '.join(map(str, cluster_ids))})[_own]) AS cluster",
        f"{_distances_sql(means)}[_own] AS distance",
    )


def _standardise(rows: DataFrame, x: str, y: str) -> DataFrame:
    stats = rows.select(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in (x, y))
    ).first()

    def z_score(name: str, mean: float | None, stddev: float | None):
        return (F.col(name) - mean) / stddev if (stddev or 0) > EPSILON else F.lit(0.0)

    return rows.withColumns({"_x": z_score(x, *stats[0]), "_y": z_score(y, *stats[1])})


def _init_centres(points_df: DataFrame, num_clusters: int) -> Centres:
    """Return the centres from the best of several weighted k-means++ runs on the grid cells."""
    cell_key = [
        F.expr(f"round({GRID_DENSITY} * asinh({name}))") for name in ("_x", "_y")
    ]
    cells = sorted(
        points_df.groupBy(*cell_key)
        .agg(F.avg("_x"), F.avg("_y"), F.count("*"))
        .collect()
    )
    if len(cells) <= num_clusters:
        return [tuple(row[2:4]) for row in cells] or [(0.0, 0.0)]
    coords = np.array(cells)[:, 2:4]
    weights = np.array(cells)[:, 4]
    rng = np.random.default_rng(0)

    def squared_distances(centres: Centres) -> np.ndarray:
        return ((coords[:, None] - np.array(centres)) ** 2).sum(axis=2)

    def run_k_means() -> Centres:
        centres, sampling_weights = [], weights
        for _ in range(num_clusters):
            centres.append(
                tuple(rng.choice(coords, p=sampling_weights / sampling_weights.sum()))
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(MAX_PASSES):
            labels, prev_centres = squared_distances(centres).argmin(axis=1), centres
            centres = [
                tuple(np.average(coords, 0, weights * (labels == k)))
                for k in np.unique(labels)
            ]
            if centres == prev_centres:
                break
        return centres

    candidates = [run_k_means() for _ in range(NUM_RESTARTS)]
    return min(
        candidates,
        key=lambda c: round(
            np.average(squared_distances(c).min(axis=1), 0, weights), 9
        ),
    )


def _run_lloyd_iterations(
    points_df: DataFrame, centres: Centres, num_clusters: int
) -> tuple[Centres, Centres]:
    """Run Lloyd's algorithm and return the centres used for assignment and the cluster means."""
    prev_centres = None
    for _ in range(MAX_PASSES):
        stats = sorted(
            points_df.groupBy(F.expr(_nearest_centre_sql(centres)))
            .agg(
                F.expr("struct(avg(_x), avg(_y)) AS mean"),
                F.count("*").alias("size"),
                F.expr(
                    f"count_if({_nearest_centre_sql(centres)} != {_nearest_centre_sql(prev_centres or centres)}) AS moved"
                ),
                F.expr(f"max(array_min({_distances_sql(centres)})) AS radius"),
            )
            .collect()
        )
        means = [tuple(cluster.mean) for cluster in stats]
        if not stats:
            return centres, centres
        if (
            len(stats) < num_clusters
            and max(cluster.radius for cluster in stats) > EPSILON
        ):
            prev_centres = None
            centres = [*means, _find_farthest_point(points_df, means)]
        elif len(stats) < len(centres):
            prev_centres, centres = None, means
        elif prev_centres and sum(
            c.moved for c in stats
        ) <= CONVERGENCE_TOLERANCE * sum(c.size for c in stats):
            return prev_centres, centres
        else:
            prev_centres, centres = centres, means
    raise BuildError(f"The clusters have not settled after {MAX_PASSES} passes.")


def _find_farthest_point(points_df: DataFrame, centres: Centres) -> tuple[float, float]:
    farthest_sql = (
        f"max(struct(round(array_min({_distances_sql(centres)}), 12), _x, _y))"
    )
    return tuple(points_df.selectExpr(farthest_sql).first()[0][1:])


def _distances_sql(centres: Centres) -> str:
    return f"array({', '.join(f'hypot(_x - {x:.17e}, _y - {y:.17e})' for x, y in centres)})"


def _nearest_centre_sql(centres: Centres) -> str:
    return f"int(array_position({_distances_sql(centres)}, array_min({_distances_sql(centres)})) - 1)"
