"""Group near duplicates with an exact Jaccard self-join on word shingles and connected components.

Candidate pairs are generated within tiles. A tile contains the sets in one size band that share a
particular rare shingle, which avoids an all-pairs comparison within the band. For each candidate
pair, a popcount over two hashed bitmaps gives an upper bound on the overlap. The sorted shingle
arrays are fetched and intersected only for pairs that can still meet the similarity threshold.

A group of n near duplicates has about n * n / 2 edges, but n are enough to connect it. Each set is
therefore first compared with a single anchor. The tiles then pair only sets that are not yet
connected, so no edge that could change a group is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_small, get_latest_per_key
from staplewatch.distributed.workspace import checkpoint_rows
from staplewatch.llm.columns import whole_text
from staplewatch.llm.components import connected_components
from staplewatch.llm.crowded_tiles import find_skewed_tile_edges
from staplewatch.llm.repeats import DeduplicatedRows
from staplewatch.llm.shingles import (
    SLICE_BYTES,
    are_similar,
    count_slices,
    exact_difference,
    least_difference,
    profile_documents,
)
from staplewatch.llm.staging import Scratch
from staplewatch.llm.worker_memory import with_memory_release

TILE_KEY = ["band", "shingle"]

# A tile with more sets than this outside its largest component is treated as skewed and compared
# in blocks. This caps the number of candidate pairs that a tile generates per set.
CROWDED_SETS = 32


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold_pct: int = 75,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for rows of ``doc_id`` and ``text``.

    Each text becomes a set of ``width``-word shingles, with ASCII letters lowercased; a shorter
    text is a single shingle. Two documents share an edge when their Jaccard similarity is at least
    ``threshold_pct`` percent, and ``component_id`` is the smallest ID in the connected component.
    Shingles are compared by 64-bit hashes. ``slice_bytes`` controls task size and does not affect
    the result.

    Null and blank texts have no shingles or edges. Every input row produces one output row. Rows
    with the same ID are treated as one document with the edges of all their texts, and fully
    duplicated rows are shingled only once. A row with a null ID has no edges and a null component.
    Other columns are ignored.
    """
    if width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("width must be positive, and percent above 0 and at most 100")
    texts = docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
    deduplicated = DeduplicatedRows(texts, "doc_id")
    num_slices = count_slices(deduplicated.distinct, slice_bytes)
    with Scratch(docs.sparkSession, "jaccard-join", files=num_slices) as scratch:
        profiles = scratch.store(
            profile_documents(deduplicated.distinct, width, threshold_pct, num_slices)
        )
        shingle_sets = profiles.filter("digest IS NOT NULL")
        digest_groups = shingle_sets.groupBy("digest").agg(
            F.min("doc_id").alias("root"), F.count("*").alias("n")
        )
        duplicates = shingle_sets.join(
            scratch.store(digest_groups.filter("n > 1")), "digest"
        ).filter("doc_id != root")
        duplicates = scratch.store(duplicates.select("digest", "doc_id", "root"))
        distinct_sets = shingle_sets.select(
            "digest", "doc_id", "size", "n_unique", "prefix"
        )
        distinct_sets = scratch.store(
            distinct_sets.join(duplicates, ["doc_id", "digest"], "left_anti")
        )

        edges = _find_spanning_edges(
            distinct_sets, shingle_sets, threshold_pct, scratch
        ).union(duplicates.drop("digest"))
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "doc_id"
        )
        groups = profiles.join(components, "doc_id", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "copies",
        )
        return checkpoint_rows(deduplicated.restore(groups))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns.

    Ties are broken by keeping the greatest text. Rows with a null ID are always kept.
    """
    groups = find_near_duplicate_groups(docs, width, threshold_pct).dropna(
        subset="doc_id"
    )
    id_counts = groups.groupBy("doc_id", "component_id").count()
    excluded_ids = broadcast_if_small(
        id_counts.filter("doc_id != component_id OR count > 1").select("doc_id")
    )
    tied_ids = checkpoint_rows(
        id_counts.filter("doc_id = component_id AND count > 1").select("doc_id")
    )
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    retained_rows = rows.join(excluded_ids, "doc_id", "left_anti")
    if not tied_ids.isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_ids), "doc_id", "left_semi")
        retained_rows = retained_rows.union(
            get_latest_per_key(tied_rows, ["doc_id"], ["text"])
        )
    return retained_rows.select("document.*")


def _find_spanning_edges(
    distinct_sets: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges that give the distinct sets the same components as the full similarity graph."""

    def assign_to_active_tiles(
        components: DataFrame | None,
    ) -> tuple[DataFrame, DataFrame]:
        entries = _assign_to_tiles(distinct_sets, components, threshold_pct)
        tiles = scratch.store(_find_active_tiles(entries))
        return entries.join(tiles, TILE_KEY), tiles

    anchor_edges = _verify_pairs(
        _generate_anchor_pairs(assign_to_active_tiles(None)[0]),
        shingle_sets,
        threshold_pct,
    )
    components = connected_components(anchor_edges, scratch)
    entries, tiles = assign_to_active_tiles(components)
    edges = components.union(
        _verify_pairs(
            _generate_remaining_pairs(entries.filter("NOT crowded")),
            shingle_sets,
            threshold_pct,
        )
    )
    if tiles.filter("crowded").isEmpty():
        return edges
    return edges.union(
        find_skewed_tile_edges(
            entries.filter("crowded"), shingle_sets, threshold_pct, scratch
        )
    )


def _assign_to_tiles(
    distinct_sets: DataFrame, components: DataFrame | None, threshold_pct: int
) -> DataFrame:
    """Assign each set to the tiles where it could match a set of equal or smaller size.

    If the tile's shingle is the rarest that two sets share, only shingles from that position on
    can overlap. ``reach`` is the largest size of the other set for which that overlap meets the
    threshold. ``host`` marks an entry in the set's own band that can be the smaller side of a pair.
    """
    if components is None:
        labelled_sets = distinct_sets.withColumn("root", F.col("doc_id"))
    else:
        labelled_sets = distinct_sets.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
    band_sql = "floor(log2({}))".format
    min_size_sql = f"(size * {threshold_pct} + 99) div 100"
    return (
        labelled_sets.selectExpr("*", "posexplode(prefix) AS (position, shingle)")
        .selectExpr(
            "doc_id",
            "coalesce(root, doc_id) AS component",
            "size",
            "shingle",
            f"(size - n_unique - position) * {100 + threshold_pct} div {threshold_pct} - size AS reach",
        )
        .selectExpr(
            "*",
            f"explode(sequence({band_sql(min_size_sql)}, {band_sql('least(size, reach)')})) AS band",
        )
        .withColumn("host", F.expr(f"reach >= size AND band = {band_sql('size')}"))
    )


def _find_active_tiles(entries: DataFrame) -> DataFrame:
    """Return the tiles that could pair unconnected sets, flagging skewed tiles as ``crowded``.

    A tile's ``anchor`` is the set in its largest component with the smallest share of shingles
    rarer than the tile's.
    """
    anchor_sql = (
        "min(struct(-reach / size AS rarer, doc_id, size, reach, component)) AS central"
    )
    component_stats = entries.groupBy(*TILE_KEY, "component").agg(
        F.count("*").alias("n"), F.expr("any(host) AS host"), F.expr(anchor_sql)
    )
    aggregations = [
        "min(struct(-n, central)).central AS anchor",
        "any(host) AS host",
        "sum(n) - max(n) AS outside",
    ]
    tiles = (
        component_stats.groupBy(*TILE_KEY)
        .agg(*map(F.expr, aggregations))
        .filter("host AND outside > 0")
    )
    return tiles.select(
        *TILE_KEY, "anchor", (F.col("outside") > CROWDED_SETS).alias("crowded")
    )


def _generate_anchor_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set with its top-ranked anchor that passes the size filter, if there is one."""
    return (
        entries.filter("component != anchor.component")
        .filter("size <= anchor.reach AND anchor.size <= reach")
        .groupBy(F.col("doc_id").alias("first"), "size")
        .agg(F.min("anchor").alias("anchor"))
        .selectExpr("first", "anchor.doc_id AS second")
    )


def _generate_remaining_pairs(entries: DataFrame) -> DataFrame:
    """Return all pairs within a tile that pass the size filter and are in different components.

    Membership of the tile's largest component is part of the join key, so the join never
    generates pairs within that component.
    """
    in_largest_sql = "component = anchor.component"
    entry_sql = "struct(size, doc_id, reach, component)"
    smaller_sets = entries.filter("host").selectExpr(
        *TILE_KEY, f"{in_largest_sql} AS side", f"{entry_sql} AS small"
    )
    larger_sets = entries.selectExpr(
        *TILE_KEY,
        f"explode(if({in_largest_sql}, array(false), array(false, true))) AS side",
        f"{entry_sql} AS large",
    )
    return (
        smaller_sets.join(larger_sets, [*TILE_KEY, "side"])
        .filter("small < large AND small.component != large.component")
        .filter("large.size <= small.reach AND small.size <= large.reach")
        .selectExpr("small.doc_id AS first", "large.doc_id AS second")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    candidates = _filter_similar_pairs(
        pairs, shingle_sets, "bitmap", least_difference, threshold_pct
    )
    return _filter_similar_pairs(
        candidates, shingle_sets, "shingles", exact_difference, threshold_pct
    )


def _filter_similar_pairs(
    pairs: DataFrame,
    shingle_sets: DataFrame,
    column: str,
    difference_fn: Callable[[bytes, bytes], int],
    threshold_pct: int,
) -> DataFrame:
    """Keep the pairs that meet the threshold, as measured by ``difference_fn`` on ``column``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(batch["first_set"], batch["second_set"])
            differences = np.array(
                [difference_fn(a.as_py(), b.as_py()) for a, b in set_pairs], np.int64
            )
            total_sizes = (
                batch["first_size"].to_numpy() + batch["second_size"].to_numpy()
            )
            yield batch.select(["first", "second"]).filter(
                are_similar(total_sizes, differences, threshold_pct)
            )

    for side in ("first", "second"):
        payload = shingle_sets.select("doc_id", "size", column).toDF(
            side, f"{side}_size", f"{side}_set"
        )
        pairs = pairs.join(payload, side)
    return pairs.mapInArrow(
        with_memory_release(filter_batches), "first long, second long"
    )
