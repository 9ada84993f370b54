"""Stage intermediate tables in shared storage to truncate lineage and survive executor loss."""

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staplewatch.distributed.workspace import (
    SKEW_SETTINGS,
    default_settings,
    new_scratch_dir,
)
from staplewatch.sources.folders import Location

WRITE_SETTINGS = {
    **SKEW_SETTINGS,
    # Free disk space: a table's shuffle files are no longer needed once it is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size, as the JVM and the Python worker each hold one or two batches off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet directory, by default in shared storage, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. Materialising an
    aggregate also lets adaptive query execution split skewed keys in joins against it.
    """
    spark = df.sparkSession
    path = path or new_scratch_dir(spark, "table")
    with default_settings(spark, WRITE_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def stage_as_parquet(df: DataFrame) -> str:
    """Return the path of a Parquet directory that contains exactly the rows of ``df``.

    If ``df`` is an unmodified full scan of a directory, that directory is reused without copying.
    Any other DataFrame is written to a new directory in shared storage.
    """
    input_dirs = {unquote(file).rpartition("/")[0] for file in df.inputFiles()}
    if len(input_dirs) == 1:
        [input_dir] = input_dirs
        # Scans compare equal only if their path strings match, so try all three local path forms.
        for path in {
            input_dir.replace("file:///", prefix)
            for prefix in ("/", "file:/", "file:///")
        }:
            if _is_scan_of(df, path):
                return path
    path = new_scratch_dir(df.sparkSession, "landed")
    store(df, path)
    return path


class Scratch:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits.

    ``files`` is the maximum number of files a table needs. If the session has far more shuffle
    partitions than that, tables are repartitioned before writing to avoid small-file overhead.
    """

    def __init__(self, spark: SparkSession, purpose: str, files: int | None = None):
        self._folder = Location(spark, new_scratch_dir(spark, purpose))
        files = files and max(files, spark.sparkContext.defaultParallelism)
        needs_repartition = (
            files and int(spark.conf.get("spark.sql.shuffle.partitions")) > 10 * files
        )
        self._files = files if needs_repartition else None

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        df = df.repartition(self._files) if self._files else df
        return store(df, (self._folder / uuid.uuid4().hex).path)


def _is_scan_of(df: DataFrame, path: str) -> bool:
    try:
        scan = df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException:
        # A directory whose name is interpreted as a glob pattern is not found by its literal path.
        return False
    return scan.sameSemantics(df) and set(scan.inputFiles()) == set(df.inputFiles())
