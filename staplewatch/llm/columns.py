"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # ``lower`` is many times faster than ``translate`` and equivalent on pure ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def deterministic_uniform(*key_cols: Column | str) -> Column:
    """Hash the key to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, row_count: int, limit: int, *key_cols: Column | str
) -> DataFrame:
    """Sample up to ``limit`` of ``row_count`` rows, taking the lowest key hashes in order."""
    # Prefilter so that the final task receives about ``limit`` rows regardless of input size.
    sample_df = df.filter(
        deterministic_uniform(*key_cols) < (1.1 * limit + 50) / max(row_count, 1)
    )
    return sample_df.orderBy(deterministic_uniform(*key_cols)).limit(limit)
