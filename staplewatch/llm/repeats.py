"""Deduplicate rows before processing and restore the duplicates afterwards.

Hash partitioning cannot spread identical rows across tasks. To avoid that skew, duplicates are
counted before an operator shuffles, and each distinct row's result is replicated afterwards.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_small

# Above this many copies of a row, replication is spread across multiple tasks.
DUPLICATE_BATCH_SIZE = 1000


class DeduplicatedRows:
    """The ``distinct`` rows of a table, with occurrence counts in ``copies``. Nulls compare equal.

    Duplicates share the same ``key``, so only rows with a duplicate key are shuffled and compared.
    If there are none, the check reads only the key column.
    """

    def __init__(self, rows: DataFrame, key: str):
        duplicate_keys = (
            rows.groupBy(F.xxhash64(key).alias("shared")).count().filter("count > 1")
        )
        self._most = duplicate_keys.agg(F.max("count")).first()[0] or 1
        self.distinct = rows.withColumn("copies", F.lit(1).cast("long"))
        if self._most > 1:
            duplicate_keys = broadcast_if_small(duplicate_keys.select("shared"))
            join_condition = F.xxhash64(key) == F.col("shared")
            row_counts = (
                rows.join(duplicate_keys, join_condition, "left_semi")
                .groupBy(rows.columns)
                .count()
            )
            self.distinct = self.distinct.join(
                duplicate_keys, join_condition, "left_anti"
            ).union(row_counts)

    def restore(self, results: DataFrame) -> DataFrame:
        """Replicate each result row ``copies`` times and drop that column."""
        if self._most > DUPLICATE_BATCH_SIZE:
            # Explode in two stages with a shuffle between them, limiting each stage's fan-out to
            # about the square root of the largest count.
            batch_size = isqrt(self._most)
            num_partitions = int(
                results.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            results = (
                results.withColumn(
                    "copies", F.expr(f"explode(sequence(copies, 1, -{batch_size}))")
                )
                .withColumn("copies", F.least("copies", F.lit(batch_size)))
                .repartition(num_partitions)
            )
        if self._most > 1:
            results = results.withColumn(
                "copies", F.expr("explode(sequence(1, copies))")
            )
        return results.drop("copies")
