"""Write a stream to a warehouse with exactly-once semantics for each micro-batch."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staplewatch.distributed.workspace import SKEW_SETTINGS, default_settings
from staplewatch.errors import BuildError
from staplewatch.sources.partitioning import WRITER_SETTINGS
from staplewatch.sources.warehouse import Draft, StreamPosition, Warehouse

# Late data is always accepted, so state is unbounded. RocksDB keeps it off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each executor hosts many state stores, so share one memory limit and skip disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    schema: StructType,
    write_batch: Callable[[Draft, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream into ``table``, publishing one release per micro-batch via ``write_batch``.

    Each release records the stream position, so a batch replayed after a restart is skipped and
    a rebuilt table reprocesses the whole stream. With a ``trigger_interval`` such as '5 minutes',
    the query keeps running; otherwise it processes the available data and stops.
    """
    if table not in warehouse.current().streams:
        with warehouse.release() as initial_draft:
            initial_draft.declare(table, schema)
            initial_draft.streams[table] = StreamPosition(
                f"streams/{table}-{uuid.uuid4().hex}"
            )
    checkpoint, last_batch_id = warehouse.current().streams[table]
    if (warehouse.root / checkpoint / f"commits/{last_batch_id + 1}").exists():
        raise BuildError(
            f"{table} has lost batch {last_batch_id + 1} of its stream and must be rebuilt."
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = warehouse.current()
        position = current.streams.get(table)
        if position == (checkpoint, batch_id):
            # Consume the replayed batch anyway: stateful operators only commit once it is read.
            batch_df.write.format("noop").mode("append").save()
        elif position == (checkpoint, batch_id - 1):
            with warehouse.release(current) as draft:
                write_batch(draft, batch_df)
                draft.streams[table] = StreamPosition(checkpoint, batch_id)
        else:
            raise BuildError(
                f"{table} is at {position}, not just before batch {batch_id} of {checkpoint}."
            )

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root.path}/{checkpoint}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(publish_batch)
    )
    with use_default_state_settings(stream_df.sparkSession):
        return writer.start()


def start_upsert_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key_columns: list[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert into a table from a stream that emits the latest row for each changed key."""

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert(table, batch_df, key_columns)

    return start_stream(
        stream_df, warehouse, table, stream_df.schema, upsert_batch, trigger_interval
    )


def start_append_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append every row of a stream to a table."""

    def append_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(table, batch_df)

    return start_stream(
        stream_df, warehouse, table, stream_df.schema, append_batch, trigger_interval
    )


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id``, regardless of how late the duplicates arrive.

    Streaming deduplication shuffles every row, so a hot key would overload a single task. To limit
    this skew, a stateless first pass deduplicates within each Arrow batch without a shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["update_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return updates_df.mapInArrow(deduplicate_batches, updates_df.schema).dropDuplicates(
        ["update_id"]
    )


def use_default_state_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply defaults for unset state settings; a query copies them when it starts."""
    defaults = STATE_SETTINGS | SKEW_SETTINGS | WRITER_SETTINGS
    if spark.sparkContext.master.partition("[")[0] == "local":
        # Spark's default would open 200 state stores per operator on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return default_settings(spark, defaults)
