"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and packing.

Each stage takes ``(spark, docs, sf_dir)`` and depends only on ``docs``. Every stage but the last
returns a subset of its input rows, preserving any extra columns. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplewatch.llm import jobs
from staplewatch.llm.exact_dedup import drop_exact_duplicates
from staplewatch.llm.jaccard_join import drop_near_duplicates
from staplewatch.llm.mixing import mix_documents
from staplewatch.llm.packing import pack_documents
from staplewatch.llm.quality import drop_low_quality
from staplewatch.llm.staging import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts the classifier rejects, including nulls and blanks. Duplicates score the same."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group. Rows with no id or no words are all kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, dropping texts with no words.

    A null source or language is treated as its own category.
    """
    return mix_documents(docs).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into segments with token ids and checksums.

    A null text is encoded as just the end token id.
    """
    packed_df = pack_documents(docs, jobs.resolve_tokenizer_path(), jobs.END_ID)
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
