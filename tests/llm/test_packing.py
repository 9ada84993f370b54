"""Tests for sequence packing: token ID round trips, padding ratio and linear program optimality."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staplewatch.llm import jobs, tokenizing
from staplewatch.llm.cutting_stock import (
    find_best_patterns,
    plan_patterns,
    solve_relaxation,
)
from staplewatch.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import make_edge_case_texts, make_documents_df, generate_prose
from tests.support import read_table_rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def compute_padding_ratio(chunks, capacity: int) -> float:
    """Return the padding ratio, asserting that sequences have no gaps and fit within capacity."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / (len(sequence_lengths) * capacity)


def test_job_packs_every_token_once_with_low_padding_and_few_splits(
    spark, sample_dir, encode
):
    chunks = jobs.sequence_packing(spark, sample_dir).collect()
    tokens_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    packed_counts = Counter()
    for chunk in sorted(chunks):
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start :][: chunk.length], "<u4")
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert compute_padding_ratio(chunks, 2048) < 0.02
    assert sum(chunk.start % 2048 > 0 for chunk in chunks) < 0.1 * len(tokens_by_doc)


def test_edge_case_rows_round_trip_through_sequences(spark, many_partitions, encode):
    rows = [
        *enumerate(make_edge_case_texts()),
        (3, "one"),
        (None, "no id"),
        (None, None),
    ]
    packed = pack_documents(
        make_documents_df(spark, rows), jobs.resolve_tokenizer_path(), 1, capacity=100
    )
    chunks = packed.collect()
    assembled = assemble_sequences(packed).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    assert compute_padding_ratio(chunks, 100) < 0.01
    assert Counter(
        (chunk.doc_id, chunk.start + n, sequences[chunk.sequence_id][chunk.offset + n])
        for chunk in chunks
        for n in range(chunk.length)
    ) == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(encode(text))
    )
    assert (
        pack_documents(
            make_documents_df(spark, []), jobs.resolve_tokenizer_path(), 1
        ).collect()
        == []
    )


@pytest.mark.parametrize("max_padding, pieces, share", [(1, 50, 0.4), (0.02, 70, 0)])
def test_leftover_chunks_are_split_only_to_meet_max_padding(
    spark, max_padding, pieces, share
):
    docs = make_documents_df(spark, [(n, " the" * 59) for n in range(50)])
    packed = pack_documents(
        docs, jobs.resolve_tokenizer_path(), 1, 100, max_padding
    ).collect()
    assert (len(packed), compute_padding_ratio(packed, 100)) == pytest.approx(
        (pieces, share)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 2000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = tokenizing.TextEncoder(tokenizer.to_str())
    fragments = [
        *"    \n\t\x1c\x85\xa0\u1680\u2003\u3000'st1é.<😀\0",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)
        ]
        texts.append(generate_prose(rng.random()))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_knapsack_matches_brute_force():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 5, 7, 11])
    feasible_patterns = np.array(
        [p for p in product(range(11), repeat=4) if np.dot(p, sizes) <= 30]
    )
    for prices in rng.normal(size=(50, 4)) + 0.2 * sizes:
        best_patterns = find_best_patterns(sizes, prices, 30)
        assert (best_patterns @ sizes <= 30).all()
        assert best_patterns @ prices == pytest.approx(
            [
                max(feasible_patterns[counts > 0] @ prices)
                for counts in feasible_patterns.T
            ]
        )


def test_textbook_cutting_stock_problem_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert solve_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(
        452.25, rel=1e-3
    )
    assert sum(count for _, count in plan_patterns(sizes, demand, 100)) <= 454


@pytest.mark.parametrize("scale", [3, 10**9])
def test_plans_meet_demand_exactly_at_any_scale(scale):
    sizes = np.arange(5, 2049, 7)
    demand = 1 + np.random.default_rng(0).integers(scale, size=len(sizes)) * 2048 // (
        sizes + 500
    )
    plan = plan_patterns(sizes, demand, 2048)
    assert (sum(pattern * count for pattern, count in plan) == demand).all()
    assert max(pattern @ sizes for pattern, _ in plan) <= 2048
    assert sum(count for _, count in plan) <= 1.01 * (sizes @ demand) / 2048
