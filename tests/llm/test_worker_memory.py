"""Tests that a Python worker releases memory after a task finishes."""

import multiprocessing
import random
import re
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle

from staplewatch.llm import jobs, packing


def get_anonymous_rss_kb() -> int:
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])


def share_kept(pickled_task: bytes) -> float:
    """Run a task on synthetic words and return the fraction of peak RSS growth still resident."""
    task = cloudpickle.loads(pickled_task)
    rng = random.Random(1)
    texts = [rng.randbytes(2000).hex(" ", 2) for _ in range(1200)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    baseline_rss = get_anonymous_rss_kb()
    peak_rss = max(get_anonymous_rss_kb() for _ in task(iter([batch])))
    return (get_anonymous_rss_kb() - baseline_rss) / (peak_rss - baseline_rss)


def test_tokenization_releases_memory(spark, monkeypatch):
    docs = spark.range(1).selectExpr("id AS doc_id", "'' AS text")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, task, schema: task)
    task = packing._tokenize_and_chunk(
        docs, Path(jobs.resolve_tokenizer_path()).read_text("utf-8"), jobs.END_ID, 2048
    )
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as worker:
        assert worker.submit(share_kept, cloudpickle.dumps(task)).result() < 0.4
