"""A Parquet warehouse with atomic multi-table commits.

Jobs write to new directories under ``data/`` and then list them in the next numbered manifest under
``releases/``. Readers use the latest manifest, so they never see partial writes and their snapshots
stay readable. A commit is a single directory rename, which requires a file system with atomic
renames, such as HDFS or a POSIX file system.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staplewatch.distributed.joins import anti_join_on_key
from staplewatch.distributed.workspace import (
    SKEW_SETTINGS,
    default_settings,
    resolve_output_dir,
    run_concurrently,
)
from staplewatch.errors import BuildError, PublishConflict
from staplewatch.sources.folders import Location
from staplewatch.sources.partitioning import WRITER_SETTINGS, Partitioning

MANIFEST = "manifest.json"

MAX_PARTS = 32

# Matches Spark errors caused by missing or corrupt files, as opposed to transient failures.
_CORRUPTION_ERROR_PATTERN = re.compile(
    "FileNotFoundException|FILE_NOT_EXIST|PATH_NOT_FOUND|ChecksumException|not a Parquet file"
    "|corrupted file|can not read class|ParquetDecodingException"
)


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: schema, data directories with sizes in bytes, partitioning and read order."""

    schema: dict
    rows: dict[str, int] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    order: list[str] = field(default_factory=list)

    @classmethod
    def from_json(cls, metadata: dict) -> "StoredTable":
        partition_spec = metadata.get("partitioning")
        return cls(
            **{
                **metadata,
                "partitioning": partition_spec and Partitioning(**partition_spec),
            }
        )


class StreamPosition(NamedTuple):
    """Checkpoint directory and last committed batch ID of the stream that writes to a table."""

    checkpoint: str
    batch: int = -1


class Release:
    """A point-in-time snapshot of the warehouse's tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        number: int,
        tables: Mapping[str, StoredTable],
        streams: Mapping[str, StreamPosition],
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.tables = dict(tables)
        self.streams = dict(streams)

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a table, applying its sort order if it has one.

        ``keys`` prunes the scan to partitions that may contain those keys; it does not filter rows.
        """
        if name not in self.tables:
            raise BuildError(f"No table {name} is published in {self.root.path}.")
        table = self.tables[name]
        df = self._scan(StructType.fromJson(table.schema), self._folders(table, keys))
        return df.orderBy(*map(_sort_key, table.order)) if table.order else df

    def is_complete(self, name: str, keys: DataFrame | None = None) -> bool:
        """Check that the table and its directories (pruned by ``keys``) exist at recorded sizes."""
        table = self.tables.get(name)
        return table is not None and all(
            (location := self.root / path).exists()
            and location.size() == table.rows[path]
            for path in self._folders(table, keys)
        )

    def is_usable(self, name: str, keys: DataFrame | None = None) -> bool:
        """Check that the table (pruned by ``keys``) is complete and any data files can be opened.

        Errors that do not indicate missing or corrupt files, such as executor loss, are re-raised.
        """
        if not self.is_complete(name, keys):
            return False
        try:
            self.read(name, keys).select().write.format("noop").mode("append").save()
        except (PySparkException, Py4JJavaError) as error:
            if not _CORRUPTION_ERROR_PATTERN.search(str(error)):
                raise
            return False
        return True

    def changed_since(self, other: "Release") -> set[str]:
        """Return the names of tables whose metadata or stream positions differ from ``other``."""
        return {
            name
            for current, previous in (
                (self.tables, other.tables),
                (self.streams, other.streams),
            )
            for name in {*current, *previous}
            if current.get(name) != previous.get(name)
        }

    def _scan(self, schema: StructType, paths: Collection[str]) -> DataFrame:
        if not paths:
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(0).filter("false").select(*null_cols)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root.path}/{p}" for p in paths)
        )

    def _folders(self, table: StoredTable, keys: DataFrame | None) -> list[str]:
        if keys is None or table.partitioning is None:
            return list(table.rows)
        return table.partitioning.folders_of(keys, list(table.rows))


class Draft(Release):
    """An uncommitted release with read-your-writes semantics."""

    def __init__(self, base: Release):
        super().__init__(
            base.spark, base.root, base.number + 1, base.tables, base.streams
        )
        self._base = base
        self._read: set[str] = set()
        self._attempt = uuid.uuid4().hex
        self._folder = f"data/{self._attempt}"

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        self._read.add(name)
        return super().read(name, keys)

    def declare(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        self.tables.setdefault(
            name, StoredTable(schema.jsonValue(), partitioning=partitioning)
        )

    def partition_on_merge(self, name: str, partitioning: Partitioning) -> None:
        """Defer partitioning an unpartitioned table until its first upsert rewrites it anyway."""
        self.tables[name] = replace(self.tables[name], partitioning=partitioning)

    def withdraw(self, name: str) -> None:
        """Drop a table from this release, retaining its files for readers of earlier releases."""
        self.tables.pop(name, None)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Create or overwrite a table and return an unsorted scan of it.

        ``order`` lists the columns to sort by on read, each optionally followed by ``DESC``.
        """
        self.tables[name] = StoredTable(
            rows.schema.jsonValue(), {}, partitioning, list(order)
        )
        self._replace_folders(name, [], rows)
        return self._scan(rows.schema, self.tables[name].rows)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame in this draft's directory without publishing it as a table."""
        return self._scan(rows.schema, self._store("held", rows))

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *table) for table in tables.items())
        )

    def write_split(
        self,
        rows: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Write several tables in one pass, routing each row by ``target_table``."""
        output_dir = self._new_folder("split")
        routed_df = rows.withColumn("_table", target_table)
        routed_df.write.partitionBy("_table").parquet(f"{self.root.path}/{output_dir}")
        for name, columns in columns_by_table.items():
            table_dir = f"{output_dir}/_table={name}"
            location = self.root / table_dir
            location.make_folder()
            schema = StructType([rows.schema[column] for column in columns])
            self.tables[name] = StoredTable(
                schema.jsonValue(), {table_dir: location.size()}
            )

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to an append-only table, compacting the smallest parts above ``MAX_PARTS``."""
        self.declare(name, rows.schema)
        parts = {**self.tables[name].rows, **self._store(name, rows)}
        if len(parts) > MAX_PARTS:
            parts_to_compact = {
                part: parts.pop(part)
                for part in sorted(parts, key=parts.get)[: MAX_PARTS // 2]
            }
            parts.update(self._store(name, self._scan(rows.schema, parts_to_compact)))
        self.tables[name] = replace(self.tables[name], rows=parts)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        deleted: Column | None = None,
    ) -> DataFrame:
        """Upsert by key, deleting the keys of rows that match the ``deleted`` condition.

        ``rows`` must be unique by key; matching is null-safe. Affected partitions are rewritten
        (copy-on-write), so reads remain plain scans. Returns the materialized ``rows``.
        """
        self.declare(name, rows.schema)
        table = self.tables[name]
        partitioning = table.partitioning or Partitioning.by_key(rows, key)
        if deleted is None and not table.rows:
            return self.write(name, rows, partitioning)
        self.tables[name] = table = replace(table, partitioning=partitioning)
        rows = self.hold(rows)
        if not rows.isEmpty():
            schema = StructType.fromJson(table.schema)
            affected_dirs = self._folders(table, rows)
            if not partitioning.buckets:
                new_partitioning = self._fitting(partitioning, schema, table.rows)
                self.tables[name] = replace(table, partitioning=new_partitioning)
            unchanged_df = anti_join_on_key(
                self._scan(schema, affected_dirs), rows, key
            )
            upserts_df = rows if deleted is None else rows.filter(~deleted)
            self._replace_folders(
                name, affected_dirs, unchanged_df.unionByName(upserts_df)
            )
        return rows

    def _replace_folders(
        self, name: str, old_dirs: Collection[str], rows: DataFrame
    ) -> None:
        """Replace ``old_dirs`` with ``rows``, repartitioning the table if it has grown too large."""
        table, old_dirs = self.tables[name], set(old_dirs)
        dir_sizes = {
            path: size for path, size in table.rows.items() if path not in old_dirs
        }
        dir_sizes |= self._store(name, rows, table.partitioning)
        new_partitioning = self._fitting(table.partitioning, rows.schema, dir_sizes)
        if new_partitioning != table.partitioning:
            # Splitting existing partitions without a shuffle would multiply the file count.
            df = self._scan(rows.schema, dir_sizes)
            was_partitioned = table.partitioning.buckets > 0
            dir_sizes = self._store(name, df, new_partitioning, gather=was_partitioned)
        self.tables[name] = replace(
            table, rows=dir_sizes, partitioning=new_partitioning
        )

    def _fitting(
        self,
        partitioning: Partitioning | None,
        schema: StructType,
        dir_sizes: Mapping[str, int],
    ) -> Partitioning | None:
        """Return the partition spec, refining it if the partitions are oversized."""
        if partitioning and partitioning.is_outgrown(dir_sizes.values()):
            return partitioning.refined(
                self._scan(schema, dir_sizes), sum(dir_sizes.values())
            )
        return partitioning

    def _new_folder(self, name: str) -> str:
        return f"{self._folder}/{name}-{uuid.uuid4().hex[:8]}"

    def _store(
        self,
        name: str,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        gather: bool = False,
    ) -> dict[str, int]:
        output_dir = self._new_folder(name)
        location = self.root / output_dir
        if not (partitioning and partitioning.buckets):
            rows.write.parquet(location.path)
            return {output_dir: location.size()}
        partitioned_df = rows.withColumn("_part", partitioning.folder())
        if gather or not partitioning.has_few_folders():
            # Unlike repartitioning, rebalancing splits a skewed partition across tasks.
            partitioned_df = partitioned_df.hint("rebalance", "_part")
            partitioned_df = partitioned_df.sortWithinPartitions(
                "_part", *partitioning.hashed
            )
        partitioned_df.write.partitionBy("_part").parquet(location.path)
        partitions = [part for part in location.names() if part.startswith("_part=")]
        return {f"{output_dir}/{part}": (location / part).size() for part in partitions}

    def _publish(self, get_latest_release: Callable[[], Release]) -> None:
        """Commit on top of the latest release, failing if a table read or written has changed."""
        accessed_tables = self._read | self.changed_since(self._base)
        latest = self._base
        while not self._follow(latest, accessed_tables):
            latest = get_latest_release()
            conflicts = accessed_tables & latest.changed_since(self._base)
            if conflicts:
                self._discard()
                raise PublishConflict(
                    f"Another job has just changed {', '.join(sorted(conflicts))}."
                )

    def _follow(self, latest: Release, accessed_tables: set[str]) -> bool:
        """Try to commit the next release. The rename never overwrites another writer's manifest."""

        def merge_entries(committed: Mapping, pending: Mapping) -> dict:
            inherited = {k: v for k, v in committed.items() if k not in accessed_tables}
            return inherited | {
                k: v for k, v in pending.items() if k in accessed_tables
            }

        metadata = {
            "attempt": self._attempt,
            "tables": merge_entries(latest.tables, self.tables),
            "streams": merge_entries(latest.streams, self.streams),
        }
        manifest = json.dumps(metadata, default=asdict)
        staging_dir = self.root / self._folder / self._attempt
        (staging_dir / MANIFEST).write_text(manifest)
        (self.root / "releases").make_folder()
        release_dir = _release_folder(self.root, latest.number + 1)
        if not release_dir.exists():
            staging_dir.rename_to(release_dir)
            if (release_dir / MANIFEST).read_text() == manifest:
                return True
        # A rename that lost the race either failed or moved staging_dir inside release_dir.
        staging_dir.remove()
        (release_dir / self._attempt).remove()
        return False

    def _discard(self) -> None:
        (self.root / self._folder).remove()


class Warehouse:
    """Published tables stored at ``path``, or in a new directory in the session's shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = Location(spark, resolve_output_dir(spark, path, "warehouse"))
        self._newest = 0

    def current(self) -> Release:
        """Return the latest release, using the last readable manifest if its own is corrupt."""
        if not self._newest:
            names = (self.root / "releases").names()
            self._newest = max(
                (int(name) for name in names if name.isdigit()), default=0
            )
        while _release_folder(self.root, self._newest + 1).exists():
            self._newest += 1
        for number in range(self._newest, 0, -1):
            manifest = _release_folder(self.root, number) / MANIFEST
            try:
                metadata = json.loads(manifest.read_text()) if manifest.exists() else {}
                tables = {
                    name: StoredTable.from_json(t)
                    for name, t in metadata["tables"].items()
                }
                streams = {
                    name: StreamPosition(*pos)
                    for name, pos in metadata["streams"].items()
                }
                return Release(self.spark, self.root, self._newest, tables, streams)
            except (ValueError, LookupError, TypeError):
                logging.getLogger(__name__).warning(
                    "%s is damaged. Going back one release; repeat the job that wrote it.",
                    manifest.path,
                )
        return Release(self.spark, self.root, self._newest, {}, {})

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(name)

    @contextmanager
    def release(self, base: Release | None = None) -> Iterator[Draft]:
        """Open a draft on top of ``base`` (default: the latest release) and commit it on exit.

        If the block raises, or a concurrent writer has changed a table that the draft read or
        wrote, the draft's files are deleted and readers see no change.
        """
        draft = Draft(base or self.current())
        try:
            with default_settings(self.spark, SKEW_SETTINGS | WRITER_SETTINGS):
                yield draft
        except BaseException:
            draft._discard()
            raise
        draft._publish(self.current)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite a single table in a new release and return a scan of it."""
        with self.release() as draft:
            return draft.write(name, rows)


def _sort_key(term: str) -> Column:
    name = term.removesuffix(" DESC")
    return F.asc_nulls_last(name) if name == term else F.desc_nulls_last(name)


def _release_folder(root: Location, number: int) -> Location:
    return root / f"releases/{number:010d}"
