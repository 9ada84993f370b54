"""Reproducible random sampling of quotes for spot checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_small, null_safe_join
from staplewatch.functions.hashing import fingerprint

SAMPLE_SIZE = 30
BUCKETS = 2048


def stratified_sample(
    df: DataFrame, stratum: str = "commodity", size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, adding ``draw`` and ``population``.

    Randomness comes from hashing the values, so the result is independent of row order, and each
    duplicate row is a separate sampling unit. The first stage samples from the row counts of hash
    buckets to set a quota per bucket; only rows in the selected buckets are shuffled.
    """
    bucket_keys = [stratum, "_bucket"]
    hashed = df.select("*", fingerprint(df.columns)).withColumn(
        "_bucket", F.pmod("fingerprint", F.lit(BUCKETS))
    )
    bucket_counts = (
        hashed.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_tickets"))
        .withColumn("population", F.sum("_tickets").over(Window.partitionBy(stratum)))
    )
    quotas = (
        _weighted_sample(bucket_counts, [stratum], "_bucket", size, seed)
        .groupBy(*bucket_keys, "population")
        .agg(F.count("*").alias("_quota"))
    )
    candidates = (
        null_safe_join(hashed, broadcast_if_small(quotas), bucket_keys, "inner")
        .groupBy(*bucket_keys, "population", "_quota", "fingerprint")
        .agg(
            F.count("*").alias("_tickets"), F.first(F.struct(*df.columns)).alias("_row")
        )
    )
    draw_window = Window.partitionBy(stratum).orderBy("_bucket", "_place")
    return (
        _weighted_sample(candidates, bucket_keys, "fingerprint", size, seed)
        .filter("_place <= _quota")
        .select(
            "_row.*",
            F.row_number().over(draw_window).cast("long").alias("draw"),
            "population",
        )
    )


def _weighted_sample(
    items: DataFrame, group_keys: Sequence[str], item_key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` units per group, returning an item's row once per unit, ranked by ``_place``.

    An item has ``_tickets`` units. Each unit gets an exponential arrival time and the earliest are
    selected. An item's m units have exponential inter-arrival times with rates m, m - 1 and so on,
    so at most ``size`` of them need to be generated.
    """
    hash_expr = f"xxhash64({int(seed)}L, {', '.join(group_keys)}, {item_key}, _ticket)"
    interarrival_time = F.expr(
        f"-ln((shiftrightunsigned({hash_expr}, 12) + 0.5D) / pow(2, 52)) / (_tickets - _ticket)"
    )

    def select_earliest(units: DataFrame, arrival_time: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy("_arrival", item_key)
        )
        ranked = units.withColumn("_arrival", arrival_time).withColumn("_place", rank)
        return ranked.filter(F.col("_place") <= size)

    candidates = select_earliest(
        items.withColumn("_ticket", F.expr("0L")), interarrival_time
    )
    unit_index = F.expr(f"explode(sequence(0L, least(_tickets, {int(size)}) - 1))")
    cumulative_time = F.sum(interarrival_time).over(
        Window.partitionBy(*group_keys, item_key).orderBy("_ticket")
    )
    return select_earliest(
        candidates.withColumn("_ticket", unit_index), cumulative_time
    )
