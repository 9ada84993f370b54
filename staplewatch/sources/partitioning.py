"""Date and hash partitioning for large tables, so merges and lookups can prune partitions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table is partitioned, or repartitioned, once its average partition size exceeds this.
PARTITION_BYTES = 256 << 20

# Concurrent output writers per task. Up to this many partitions need no shuffle or sort on write.
OPEN_FOLDERS = 64
WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FOLDERS)}


@dataclass(frozen=True)
class Partitioning:
    """Partition spec with one directory per ``grain`` of ``dated`` and hash bucket of ``hashed``.

    Most new rows are recent, so they affect few date partitions. A small table has zero ``buckets``
    and is stored unpartitioned. A table too small to fill a partition per ``grain`` is partitioned
    ``yearly``. ``periods`` is the number of date periods at the time it was last partitioned.
    """

    hashed: list[str]
    dated: str | None = None
    grain: str = "month"
    buckets: int = 0
    yearly: bool = False
    periods: int = 0

    @classmethod
    def by_key(cls, rows: DataFrame, key: Sequence[str]) -> "Partitioning":
        """Partition by the first date column in ``key[1:]``, if any, and hash the other keys."""
        date_col = next(
            (name for name in key[1:] if dict(rows.dtypes)[name] == "date"), None
        )
        return cls([name for name in key if name != date_col], date_col)

    def folder(self) -> Column:
        """Return an expression for each row's partition value."""
        return F.concat_ws("_", self._period(), self._bucket())

    def folders_of(self, keys: DataFrame, partition_dirs: Sequence[str]) -> list[str]:
        """Return the partitions that may contain ``keys``, in any period if the date is omitted.

        The driver-side collect is bounded by the number of existing and pending partitions.
        """
        if not self.buckets:
            return list(partition_dirs)
        expr, sep = (
            (self.folder(), "=")
            if self.dated in keys.columns
            else (self._bucket(), "_")
        )
        suffixes = {str(row[0]) for row in keys.select(expr).distinct().collect()}
        return [path for path in partition_dirs if path.rpartition(sep)[2] in suffixes]

    def is_outgrown(self, partition_sizes: Collection[int]) -> bool:
        """Return whether the average partition size exceeds ``PARTITION_BYTES``."""
        return sum(partition_sizes) > PARTITION_BYTES * len(partition_sizes)

    def has_few_folders(self) -> bool:
        """Return whether a task can keep a writer open for every partition."""
        return 0 < self.periods * self.buckets < OPEN_FOLDERS

    def refined(self, rows: DataFrame, size: int) -> "Partitioning":
        """Return a partition spec for ``size`` bytes of data, with headroom for it to double."""
        period_exprs = (
            replace(self, yearly=yearly)._period() for yearly in (False, True)
        )
        periods_df = rows.select(*period_exprs).toDF("fine", "year").distinct()
        n_periods, n_years = periods_df.agg(
            F.count("fine"), F.size(F.collect_set("year"))
        ).first()
        target_partitions = 2 * size // PARTITION_BYTES
        yearly = n_periods > target_partitions
        date_partitions = max(n_years if yearly else n_periods, 1)
        buckets = target_partitions // date_partitions + 1
        # Key skew can keep partitions large, in which case adding more would not help.
        if buckets * date_partitions < 2 * self.buckets * (
            n_years if self.yearly else n_periods
        ):
            return self
        return replace(self, buckets=buckets, yearly=yearly, periods=date_partitions)

    def _period(self) -> Column:
        grain = "year" if self.yearly else self.grain
        period_start = (
            F.unix_date(F.trunc(self.dated, grain)) if self.dated else F.lit(None)
        )
        return F.coalesce(period_start.cast("string"), F.lit("undated"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.hashed), F.lit(self.buckets))
