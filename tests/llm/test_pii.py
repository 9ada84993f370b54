"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from staplewatch.llm import jobs, pii_candidates
from staplewatch.llm.pii import detect_pii, fit_redactor, redact
from staplewatch.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    make_edge_case_texts,
    make_document_table,
    make_documents_df,
    write_table,
)
from tests.support import assert_same_rows, get_physical_plan, read_table_rows


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match: str) -> bool:
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


HIGH_CONFIDENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(float(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


@pytest.fixture(scope="module")
def redactor(spark):
    return fit_redactor(generate_synthetic_examples(spark))


def test_prefilter_does_not_drop_candidates(spark, monkeypatch):
    at_variants = [" at ", "[at]", " (at) ", " @ "]
    dot_variants = [".", " dot ", " [dot] ", "(dot)"]
    texts = [
        f"write to ann{at}my-site{dot}org" for at in at_variants for dot in dot_variants
    ]
    texts += ["from dead:beef::cafe", "from ::a", "from AB:CD:EF"]
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")

    def collect_candidates():
        return dict(
            texts_df.selectExpr("text", pii_candidates.candidates_sql("text")).collect()
        )

    prefiltered = collect_candidates()
    monkeypatch.setattr(pii_candidates, "TRIGGER", "^")
    assert prefiltered == collect_candidates() and all(prefiltered.values())


def test_high_confidence_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = "a@b.c _ @ . - + ( ) é 😀 \ufeff \n 0 00 25 256 1.2.3 +49"
    fragments += " 4111111111111111 378282246310005"
    texts = [
        "".join(rng.choices([*fragments.split(" "), " "], k=30)) for _ in range(600)
    ]
    texts += [
        *make_edge_case_texts(),
        *(row["text"] for row in read_table_rows(sample_dir, "documents")),
    ]
    data_dir = write_table(tmp_path, "documents", make_document_table(enumerate(texts)))
    result = jobs.personal_data(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    rows = sorted(result.collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in HIGH_CONFIDENCE_PII_RULES.items()
        ]
        expected_spans = sum(spans_by_kind, [])
        assert row[1:6] == (
            *map(len, spans_by_kind),
            sha256(",".join(expected_spans).encode()).hexdigest(),
        ), text
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def test_ambiguous_spans_are_classified_by_format_and_context(spark, redactor):
    token = "9f2c41d07be35a6688c1f04e7d92ab3350c6e81f"
    redactions = {
        "Please call (212) 555-0187 today": "Please call [PHONE] today",
        "my phone is 2125550187.": "my phone is [PHONE].",
        "😀 ann at example dot org wrote": "😀 [EMAIL] wrote",
        f'use token = "{token}" here': 'use token = "[SECRET]" here',
        "their SSN is 078-05-1120": "their SSN is [SSN]",
        "seen from 2001:db8::8a2e:370": "seen from [IP]",
        "down at 192.0.2.44 again": "down at [IP] again",
        "4111111111111111 4012888888881881": "[CARD] [CARD]",
        "\ufeff+1 (212) 555-0187 or a@192.0.2.1\ufeff!": "\ufeff[PHONE] or [EMAIL]\ufeff!",
    }
    non_pii_texts = [
        "your order 2125550187 has shipped",
        f"fixed in commit {token} yesterday",
        "it began at 12:30:45 in 2019 with 123456789 people",
        "the number 9807915762804491 means nothing, nor does 999.1.1.1",
        None,
        "",
    ]
    rows = [(None, text) for text in [*redactions, *non_pii_texts] * 2]
    redacted = redact(detect_pii(make_documents_df(spark, rows), redactor)).select(
        "text"
    )
    assert_same_rows(
        redacted, [(text,) for text in [*redactions.values(), *non_pii_texts] * 2]
    )


def test_precision_and_recall_on_held_out_examples(spark, redactor):
    held_out = generate_synthetic_examples(spark, 8000).subtract(
        generate_synthetic_examples(spark)
    )
    detections = detect_pii(
        held_out.withColumnRenamed("spans", "truth"), redactor
    ).collect()
    expected, predicted = (
        {
            (row.text, span.kind, span.start, span.end)
            for row in detections
            for span in row[column]
        }
        for column in ("truth", "spans")
    )
    predicted_non_card = {span for span in predicted if span[1] != "card"}
    assert len(expected & predicted) > 0.95 * len(expected) and len(
        expected & predicted_non_card
    ) > 0.95 * len(predicted_non_card)


def test_scales_to_long_runs_and_many_spans_without_overflow(spark, redactor):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    texts.append("é a@b.cd " * 30_000)
    detections = detect_pii(make_documents_df(spark, enumerate(texts)), redactor)
    sizes = redact(detections).select("doc_id", F.size("spans"), F.length("text"))
    expected = [
        (0, 0, 300_000),
        (1, 0, 300_000),
        (2, 0, 300_002),
        (3, 1, 7),
        (4, 30_000, 300_000),
    ]
    assert_same_rows(sizes, expected)


def test_untrained_redactor_detects_only_high_confidence_spans(spark):
    untrained_redactor = fit_redactor(generate_synthetic_examples(spark, 0))
    detections = detect_pii(
        make_documents_df(spark, [(1, "a@b.cd, call 212-555-0187")]), untrained_redactor
    )
    assert redact(detections).first().text == "[EMAIL], call 212-555-0187"
    assert detect_pii(make_documents_df(spark, []), untrained_redactor).collect() == []
