"""Jobs that run each corpus operator over a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staplewatch.errors import BuildError
from staplewatch.llm.exact_dedup import ExactDeduplicator
from staplewatch.llm.html_extraction import extract_main_text
from staplewatch.llm.jaccard_join import find_near_duplicate_groups
from staplewatch.llm.line_dedup import dedup_lines
from staplewatch.llm.mixing import mix_documents
from staplewatch.llm.neighbours import find_nearest_neighbours
from staplewatch.llm.packing import pack_documents
from staplewatch.llm.pii import detect_pii, fit_redactor
from staplewatch.llm.pii_candidates import PII_KINDS
from staplewatch.llm.pii_examples import generate_synthetic_examples
from staplewatch.llm.quality import classify_quality
from staplewatch.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    generate_seed_labels,
)
from staplewatch.llm.vector_index import build_index
from staplewatch.sources.tables import table_path

BOILERPLATE_MIN_DOCUMENTS = 10
QUERY_SAMPLE_INTERVAL = 20
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 1
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(folder, table))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and compute its length in code points."""
    texts = extract_main_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 75% Jaccard threshold."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and a hash of the kept text."""
    docs = dedup_lines(
        read(spark, data_dir, "documents"), BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    return docs.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    source_path = table_path(data_dir, "documents")
    return ExactDeduplicator(spark, source_path, state_dir).ingest().verdicts()


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality text, and whether to keep it."""
    docs = classify_quality(read(spark, data_dir, "documents"))
    return docs.select("doc_id", "quality_score", "keep")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the distribution of sources, languages and topics."""
    return mix_documents(read(spark, data_dir, "documents")).select(
        "document.doc_id",
        "document.source",
        "document.lang",
        "topic",
        "n_tokens",
        "probability",
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(build_index(vectors), queries)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            text = F.concat_ws(":", span["kind"], span["start"], span["end"])
            kind_rank = F.array_position(F.lit(list(PII_KINDS)), span["kind"])
            return F.struct(
                kind_rank.alias("place"),
                span["start"].alias("start"),
                text.alias("text"),
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["text"], ","
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return detect_pii(docs, fit_redactor(generate_synthetic_examples(spark))).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        read(spark, data_dir, "documents"), resolve_tokenizer_path(), END_ID
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on seed labels."""
    pages = read(spark, data_dir, "pages")
    return classify_urls(pages, fit_url_model(generate_seed_labels(pages)), URL_RULES)


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer in ``folder`` (default: TOKENIZER_DIR)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise BuildError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return os.path.join(folder, TOKENIZER_FILE)
