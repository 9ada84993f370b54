"""Readers for source tables stored as ``<name>.parquet`` files or directories in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staplewatch.schemas import SOURCE_SCHEMAS
from staplewatch.sources.folders import Location, require_paths

# Split a large backlog into separately committed micro-batches so progress survives a restart.
FILES_PER_BATCH = 10_000

# By default, streams skip files a week older than the newest, which drops moved or restored files.
UNLIMITED_FILE_AGE = "365000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, raising a single ``BuildError`` that lists any missing ones."""
    require_paths(spark, {name: table_path(data_dir, name) for name in names})
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a source table as a stream that picks up new files in its directory."""
    require_paths(spark, {name: table_path(data_dir, name)})
    return stream_files(
        spark, table_path(data_dir, name), SOURCE_SCHEMAS[name], files_per_batch
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    if Location(spark, path).is_folder():
        return reader.parquet(path)
    # The file source requires a directory or a glob, so pass a single file as a glob.
    parent_dir, sep, filename = path.rpartition("/")
    return reader.parquet(f"{parent_dir}{sep}{{{filename}}}")
