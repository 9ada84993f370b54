"""Incremental exact deduplication of documents, using streaming with on-disk state.

One stream hashes each new file once into a ledger. A second stores the retained row's id and
locator for every digest in RocksDB, with no expiry. The state holds no text. When rows share a
digest, their texts are fetched by locator and compared in full, so a hash collision cannot merge
different texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staplewatch.distributed.joins import null_safe_join
from staplewatch.distributed.workspace import (
    default_settings,
    new_scratch_dir,
    checkpoint_rows,
)
from staplewatch.llm.columns import ascii_lower, whole_text
from staplewatch.llm.locators import filter_by_locator, row_locator
from staplewatch.llm.staging import Scratch, stage_as_parquet
from staplewatch.sources.tables import stream_files
from staplewatch.streaming.runner import use_default_state_settings

# The streams stop once they have caught up, so unload their state stores to free memory.
BACKFILL_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
ROWS_PER_FILE = 10_000


class ExactDeduplicator:
    """Deduplicates the Parquet file or directory ``source``, which has ``doc_id`` and ``text``.

    Texts are compared after ASCII lowercasing, with null treated as empty. Among duplicates, the
    row with the largest id is retained; null ids sort lowest. Ties are broken by file position, so
    exactly one of any repeated rows is retained. Other columns are ignored.

    ``state_dir`` holds the ledger and the state; reuse it to ingest new files incrementally. Files
    must not change once they have landed. The state key is the first ``digest_chars`` hex digits
    of the text's SHA-256. A shorter key gives the same result with less state but more comparisons.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str | None = None,
        digest_chars: int = 32,
    ):
        self._spark, self._source = spark, source
        self._schema = spark.read.parquet(source).schema
        self._digest = F.substring("text_sha256", 1, digest_chars).alias("digest")
        self.state_dir = state_dir or new_scratch_dir(spark, "exact-dedup")

    def ingest(self) -> "ExactDeduplicator":
        """Ingest the files added since the last call, processing each exactly once."""
        entries = _build_dedup_entries(
            stream_files(self._spark, self._source, self._schema)
        )
        self._run(
            entries.writeStream.option("path", f"{self.state_dir}/ledger"), "hashing"
        )
        # Partial aggregation reduces a heavily duplicated text to one row per task before it
        # reaches the state store.
        digest_groups = (
            stream_files(self._spark, f"{self.state_dir}/ledger", entries.schema)
            .select(self._digest, "doc_id", "locator")
            .groupBy("digest")
            .agg(F.max(F.struct("doc_id", "locator")), F.count("*"))
        )
        self._run(
            digest_groups.writeStream.outputMode("update").format("noop"), "state"
        )
        return self

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row."""
        return (
            self._ledger()
            .join(self._checked_hits(), "locator", "left")
            .selectExpr(
                "doc_id",
                "coalesce(keeper.doc_id, doc_id) AS keep_id",
                "coalesce(group_size, 1) AS group_size",
                "coalesce(keeper.locator = locator, true) AS kept",
                "text_sha256",
            )
        )

    def survivors(self) -> DataFrame:
        """Return the source rows with all their columns, excluding known duplicates."""
        duplicates = self._checked_hits().filter("keeper.locator != locator")
        docs = self._rows()
        return filter_by_locator(docs, row_locator(docs), duplicates, keep=False)

    def _run(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.state_dir}/{checkpoint_name}"
        )
        with use_default_state_settings(self._spark), default_settings(
            self._spark, BACKFILL_SETTINGS
        ):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._source)

    def _ledger(self) -> DataFrame:
        reader = self._spark.read.schema(_build_dedup_entries(self._rows()).schema)
        return reader.parquet(f"{self.state_dir}/ledger")

    def _fetch(self, candidates: DataFrame) -> DataFrame:
        """Fetch ``doc_id``, ``locator``, normalised ``text`` and ``digest`` for each candidate."""
        docs = self._rows()
        docs = docs.select("doc_id", "text", row_locator(docs).alias("locator"))
        return (
            filter_by_locator(docs, docs["locator"], candidates)
            .withColumn("text", _normalised_text())
            .withColumn("text_sha256", F.sha2("text", 256))
            .select("doc_id", "locator", "text", self._digest)
        )

    def _checked_hits(self) -> DataFrame:
        """Verify digest matches by text, returning ``locator``, ``keeper`` and ``group_size``."""
        ledger = self._ledger()
        row_key = F.struct("doc_id", "locator")
        aggregates = F.max(row_key).alias("keeper"), F.count("*").alias("group_size")
        if not (row_count := ledger.count()):
            return ledger.groupBy("locator").agg(*aggregates)
        with Scratch(
            self._spark, "exact-dedup-check", row_count // ROWS_PER_FILE + 1
        ) as scratch:
            with use_default_state_settings(self._spark):
                state = self._spark.read.format("statestore").load(
                    f"{self.state_dir}/state"
                )
                state = state.filter("value.count > 1").selectExpr(
                    "key.*", "value.max AS holder"
                )
                state = scratch.store(state)
            candidates = ledger.select(self._digest, "locator").join(state, "digest")
            texts = scratch.store(self._fetch(candidates))
            canonical = filter_by_locator(
                texts, texts["locator"], state.select("holder.locator")
            )
            canonical = canonical.selectExpr("digest", "text AS held")
            # Carry a text forward only if it differs from the canonical one, to form its own group.
            compared = scratch.store(
                texts.join(canonical, "digest").selectExpr(
                    "doc_id", "locator", "digest", "nullif(text, held) AS stray"
                )
            )
            groups = scratch.store(compared.groupBy("digest", "stray").agg(*aggregates))
            resolved = null_safe_join(compared, groups, ["digest", "stray"], "inner")
            return checkpoint_rows(resolved.select("locator", "keeper", "group_size"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame using the rules of :class:`ExactDeduplicator`.

    Streaming requires files. A plain scan of a Parquet directory is streamed in place, so that
    directory must not change in the meantime. Any other DataFrame is staged to Parquet first.
    """
    return (
        ExactDeduplicator(docs.sparkSession, stage_as_parquet(docs))
        .ingest()
        .survivors()
    )


def _normalised_text() -> Column:
    return ascii_lower(whole_text("text"))


def _build_dedup_entries(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.sha2(_normalised_text(), 256).alias("text_sha256"),
        row_locator(docs).alias("locator"),
    )
