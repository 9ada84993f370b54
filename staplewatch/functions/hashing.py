"""Compact hash fingerprints for wide rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns, aliased as ``fingerprint``.

    ``xxhash64`` skips nulls, so (a, null) would collide with (null, a) without the null flags.
    """
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return F.expr(f"xxhash64({hash_args}) AS fingerprint")
