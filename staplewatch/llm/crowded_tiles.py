"""Blockwise comparison of shingle sets in skewed tiles, without materialising candidate pairs.

Thousands of variants of one template can fall just below the similarity threshold. No per-set
filter prunes them, and the same pairs recur in many tiles. Tiles that share sets are therefore
merged into a cluster (the ``crowd`` column), whose size bands are partitioned into a grid of
bounded cells. Each cell's task compares bitmaps in bulk and emits only edges that merge two
components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.llm.components import connected_components
from staplewatch.llm.shingles import are_similar, fold_signature, intersection_sizes
from staplewatch.llm.staging import Scratch

# Shingle budget for each side of a cell. Every set counts as its size plus a fixed overhead.
BLOCK_SHINGLES = 1 << 20
SET_OVERHEAD = 200
MIN_GRID_SIDE = 1 / 32


def find_skewed_tile_edges(
    entries: DataFrame, shingle_sets: DataFrame, threshold_pct: int, scratch: Scratch
) -> DataFrame:
    """Return component edges with the same connectivity as all similar pairs in these tiles.

    Every set is a grid column, but only sets outside a tile's largest component are grid rows.
    """
    member_cols = ["band", "doc_id", "size", "component"]
    is_outside = F.expr("any(component != anchor.component) AS outside")
    members = entries.groupBy(*member_cols, F.col("anchor.doc_id").alias("hub")).agg(
        is_outside
    )
    members = scratch.store(members)
    clusters = connected_components(members.select("doc_id", "hub"), scratch).toDF(
        "doc_id", "root"
    )
    members = scratch.store(
        members.join(clusters, "doc_id", "left")
        .groupBy(F.coalesce("root", "doc_id").alias("crowd"), *member_cols)
        .agg(F.bool_or("outside").alias("outside"))
    )
    weight = (F.col("size") + SET_OVERHEAD) / BLOCK_SHINGLES
    row_weight = F.sum(F.when(F.col("outside"), weight))
    # Cells are roughly square, so a grid with few rows spreads its columns over more tasks.
    cell_side = F.least(F.greatest(row_weight, F.lit(MIN_GRID_SIDE)), F.lit(1.0))
    grids = members.groupBy("crowd", "band").agg(
        F.ceil(row_weight).alias("height"),
        F.ceil(F.sum(weight) / cell_side).alias("width"),
    )
    cells_expr = """
        inline(
            transform(sequence(0L, height - 1), y ->
                struct(y AS y, pmod(xxhash64(doc_id), width) AS x, false AS is_row))
            || if(outside, transform(sequence(0L, width - 1), x ->
                struct(pmod(xxhash64(doc_id), height) AS y, x AS x, true AS is_row)), array()))"""
    return (
        members.join(scratch.store(grids), ["crowd", "band"])
        .join(
            shingle_sets.select("doc_id", "size", "bitmap", "shingles"),
            ["doc_id", "size"],
        )
        .selectExpr("crowd", *member_cols, "outside", "bitmap", "shingles", cells_expr)
        .groupBy("crowd", "band", "y", "x")
        .applyInArrow(
            lambda cell: _compare_cell(cell, threshold_pct), "first long, second long"
        )
    )


def _compare_cell(cell: pa.Table, threshold_pct: int) -> pa.Table:
    ids, sizes, is_row, is_outside = (
        cell[name].to_numpy() for name in ("doc_id", "size", "is_row", "outside")
    )
    shingles = [
        np.frombuffer(packed, np.uint64) for packed in cell["shingles"].to_pylist()
    ]
    bitmaps = cell["bitmap"].to_pylist()
    min_width = min(map(len, bitmaps))
    bitmaps = np.array([fold_signature(bitmap, min_width) for bitmap in bitmaps])
    bitmaps = np.pad(bitmaps, [(0, 0), (0, -min_width % 8)]).view(np.uint64)

    component = cell["component"].to_numpy().copy()
    edges = []
    for row in np.flatnonzero(is_row):
        # A pair of sets that are both grid rows appears twice, so compare it only once.
        candidates = np.flatnonzero(
            ~is_row & (component != component[row]) & (~is_outside | (ids > ids[row]))
        )
        min_distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            are_similar(sizes[candidates] + sizes[row], min_distance, threshold_pct)
        ]
        if not len(candidates):
            continue
        total = sizes[candidates] + sizes[row]
        distance = total - 2 * intersection_sizes(
            shingles[row], [shingles[i] for i in candidates]
        )
        matched = np.unique(
            component[candidates[are_similar(total, distance, threshold_pct)]]
        )
        edges += [(component[row], other) for other in matched]
        component[np.isin(component, matched)] = component[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["first", "second"]
    )
