"""SQL expressions that extract candidate PII spans and their features from a single text.

All expressions are row-local, so there is no shuffle, and the cost is roughly linear in the text
length regardless of the number of spans. Possessive quantifiers and look-behinds keep the patterns
from backtracking or recursing on long runs, without changing what they match.
"""

from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "secret")
CONTEXT_CHARS = 32

# Prefilter: every generator requires one of these, so most texts are skipped after a single scan.
TRIGGER = (
    r"[0-9@]| (?:dot |at [\w-]++\.[A-Za-z])|[\[(](?:at|dot)[\])]|:\p{XDigit}{0,4}:"
)


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(values: str, combine: str) -> str:
    """Build SQL for an inclusive prefix scan over an array, using recursive doubling.

    ``combine`` is a SQL expression over the operands ``own`` and ``earlier``.
    """
    step_sql = "transform(so_far, (own, i) -> {})".format(
        combine.replace("earlier", "coalesce(get(so_far, i - shiftleft(1, pass)), 0)")
    )
    passes_sql = "sequence(0, int(log2(size(items) + 1)))"
    return let_sql(
        "items", values, f"aggregate({passes_sql}, items, (so_far, pass) -> {step_sql})"
    )


def luhn_remainder_sql(digits: str) -> str:
    """Build SQL for the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""
    weighted_sql = f"transform(split(reverse({digits}), ''), (d, i) -> (ascii(d) - 48) * (1 + i % 2))"
    return (
        f"aggregate({weighted_sql}, 0, (total, n) -> total + if(n > 9, n - 9, n)) % 10"
    )


def _count_chars_sql(characters: str) -> str:
    return f"length(regexp_replace(found, '[^{characters}]+', ''))"


_DIGITS_SQL = "regexp_replace(found, '[^0-9]+', '')"
_IS_CARD_SQL = f"if(length({_DIGITS_SQL}) BETWEEN 13 AND 19, {luhn_remainder_sql(_DIGITS_SQL)} = 0, false)"
_IS_OCTET_SQL = "part RLIKE '^0*+(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])?$'"


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind, with an optional SQL validation predicate, ``proof``.

    If the predicate is set, matches that pass it are marked certain and the rest are dropped.
    """

    kind: str
    pattern: str
    proof: str | None = None


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        f"forall(split(found, '[.]'), part -> {_IS_OCTET_SQL})",
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", _IS_CARD_SQL),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS_SQL}) BETWEEN 9 AND 15"
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++(?: at | ?[\[(]at[\])] ?| @ )[\w-]++"
        r"(?:(?:\.| dot | ?[\[(]dot[\])] ?)[A-Za-z][\w-]*+){1,4}",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card", r"(?<!\w)[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})"
        r"[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?!\w)",
    ),
    CandidateGenerator("ssn", r"(?<!\w)[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?!\w)"),
    CandidateGenerator(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+"
    ),
)

# Keywords that precede each PII kind, then keywords and units that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|ipv6|address|host|client|from",
    "card": "card|visa|mastercard|amex|credit|carte|karte|tarjeta",
    "phone": "call|phone|tel|telephone|telefon|mobile|cell|fax|dial",
    "ssn": "ssn|social|security|taxpayer",
    "secret": "token|key|secret|password|passwd|bearer",
}
NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|sku|part|ticket|tracking|version|build|commit|checksum|sha|total"
    "|timestamp|population"
)
UNITS = "bytes|dollars|euros|items|kg|km|ms|people|units|usd"

_KEYWORD_CASES_SQL = " ".join(
    f"WHEN '{kind}' THEN before RLIKE '(?<![a-z])({keywords})(?![a-z])'"
    for kind, keywords in CONTEXT_KEYWORDS.items()
)
FEATURES = (
    *(f"span.kind = '{kind}'" for kind in PII_KINDS),
    "length(found)",
    *map(_count_chars_sql, ("0-9", "a-z", "A-Z", " ", ".", ":", "-", "(+")),
    _IS_CARD_SQL,
    "ascii(found)",
    r"found RLIKE r'[\[(@]| dot '",
    f"CASE span.kind {_KEYWORD_CASES_SQL} END",
    f"before RLIKE '(?<![a-z])({NON_PII_KEYWORDS})(?![a-z])'",
    r"before RLIKE r'[=:] ?[\x22\x27]?\z'",
    r"before RLIKE r'([$#/]|[0-9][.,-])\z'",
    f"after RLIKE '^( ({UNITS})|[.,-][0-9])'",
)


def code_points_sql(text: str) -> str:
    """Build SQL that encodes the text as fixed-width UTF-32 for constant-time indexing."""
    return f"encode({text}, 'UTF-32')"


def substring_sql(utf32_text: str, start: str, end: str) -> str:
    """Build SQL for the substring of UTF-32 text from ``start`` to ``end`` (exclusive)."""
    # Prepend a space so that the decoder does not strip a leading byte order mark.
    bytes_sql = f"X'00000020' || substring({utf32_text}, 4 * ({start}) + 1, 4 * ({end} - ({start})))"
    return f"substring(decode({bytes_sql}, 'UTF-32'), 2)"


def candidates_sql(text: str) -> str:
    """Build SQL for an array of ``kind``, ``start``, ``end``, ``certain`` and ``features`` structs.

    ``features`` is null for certain spans. ``text`` must refer to a non-null value. Spans from
    different generators may overlap.
    """
    features_sql = f"array({', '.join(f'double({feature})' for feature in FEATURES)})"
    for name, start, end in (
        ("before", f"greatest(span.start - {CONTEXT_CHARS}, 0)", "span.start"),
        ("after", "span.end", f"span.end + {CONTEXT_CHARS}"),
    ):
        features_sql = let_sql(
            name, f"lower({substring_sql('wide', start, end)})", features_sql
        )
    struct_sql = (
        "struct(span.kind AS kind, span.start AS start, span.end AS end, span.certain AS certain,"
        f" if(span.certain, NULL, {let_sql('found', 'span.found', features_sql)}) AS features)"
    )
    spans_sql = f"concat({', '.join(_matches_sql(text, generator) for generator in CANDIDATE_GENERATORS)})"
    spans_sql = let_sql(
        "wide", code_points_sql(text), f"transform({spans_sql}, span -> {struct_sql})"
    )
    return f"if({text} RLIKE r'{TRIGGER}', {spans_sql}, array())"


def _matches_sql(text: str, generator: CandidateGenerator) -> str:
    """Build SQL for one generator's leftmost matches.

    End offsets are the cumulative lengths of the matches and the gaps preceding them.
    """
    kind, pattern, validation_sql = generator
    lengths_sql = (
        f"zip_with(hits, split({text}, r'{pattern}'), (hit, gap) -> length(gap || hit))"
    )
    span_sql = (
        f"if({validation_sql or 'true'}, struct('{kind}' AS kind, ends[n] - length(found) AS start,"
        f" ends[n] AS end, {validation_sql is not None} AS certain, found AS found), NULL)"
    )
    spans_sql = f"filter(transform(hits, (found, n) -> {span_sql}), s -> s IS NOT NULL)"
    spans_sql = let_sql(
        "ends", prefix_scan_sql(lengths_sql, "own + earlier"), spans_sql
    )
    extract_sql = f"regexp_extract_all({text}, r'{pattern}', 0)"
    return let_sql("hits", extract_sql, f"if(size(hits) > 0, {spans_sql}, array())")
