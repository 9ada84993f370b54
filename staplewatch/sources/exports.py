"""File exports for consumers outside Spark."""

from pyspark.sql import DataFrame

LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write standard CSV with a header to a new directory, preserving quotes and whitespace."""
    df.write.options(**LOSSLESS_CSV_OPTIONS).csv(path, header=True)
