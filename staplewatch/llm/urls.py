"""Extract URL components without failing on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staplewatch.llm.columns import ascii_lower

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_host(url: Column | str) -> Column:
    """Return the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``, or empty."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Return the path, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def url_query(url: Column | str) -> Column:
    """Return the query string, between ``?`` and ``#``; empty if there is none."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
