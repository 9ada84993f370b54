"""Register and query named tables for ad hoc SQL analysis."""

from collections.abc import Iterable, Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from staplewatch.errors import BuildError


def register_source(name: str, df: DataFrame) -> DataFrame:
    """Register the DataFrame as a session-scoped temp view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def missing_tables(spark: SparkSession, names: Iterable[str]) -> list[str]:
    """Return the names of missing or unreadable tables. An empty table counts as present."""

    def can_query(name: str) -> bool:
        try:
            spark.table(name).isEmpty()
        except (PySparkException, Py4JJavaError):
            return False
        return True

    return [
        name
        for name in names
        if not (spark.catalog.tableExists(name) and can_query(name))
    ]


def require_tables(spark: SparkSession, names: Iterable[str]) -> None:
    """Raise a single ``BuildError`` listing any missing or unreadable tables."""
    missing = missing_tables(spark, names)
    if missing:
        raise BuildError(
            f"Required tables are missing or unreadable: {', '.join(missing)}."
        )


def run_statement(
    spark: SparkSession,
    statement: str,
    required: Iterable[str] = (),
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Check the required tables, then run the SQL with ``:name`` parameters bound as literals."""
    require_tables(spark, required)
    return spark.sql(statement, args=dict(parameters or {}))
