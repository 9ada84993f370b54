"""Strict string parsers. Spark's built-in casts also accept '7d', '0x1p3' or '2021-3'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staplewatch.functions.numbers import finite_or_null

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Accepted string format for each supported data type.
PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "bigint": r"[+-]?[0-9]++",
    "double": DECIMAL_PATTERN,
}

# A quoted or unquoted CSV field. Possessive quantifiers prevent backtracking on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a yyyy-MM-dd 'date', a 'bigint' or a finite 'double', returning null if invalid."""
    value = F.when(matches_fully(text, PATTERNS[data_type]), text.try_cast(data_type))
    return finite_or_null(value) if data_type == "double" else value


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted values, returning null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches_fully(terminated_line, f"(?:{_CSV_FIELD},)*+"),
        F.transform(fields, unquote),
    )
